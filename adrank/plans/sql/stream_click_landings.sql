WITH judged AS (
    SELECT logged_at::DATE AS click_day, advertiser_id, EXISTS (
        FROM product_views v
        WHERE v.advertiser_id = c.advertiser_id AND v.product_id = c.product_id
          AND v.logged_at BETWEEN c.logged_at AND c.logged_at + INTERVAL 300 SECONDS) AS lands
    FROM attributed c WHERE type = 'click' AND logged_at IS NOT NULL
)
SELECT click_day, advertiser_id, count(*) AS clicks, count(*) FILTER (lands) AS landed,
       landed / clicks AS landing_rate
FROM judged GROUP BY click_day, advertiser_id
