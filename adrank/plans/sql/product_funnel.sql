WITH products AS (
    SELECT advertiser_id, product_id, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(views)::BIGINT AS views,
           min(date) AS first_date, max(date) AS last_date
    FROM traffic GROUP BY ALL
)
SELECT advertiser_id, product_id, impressions, clicks, views,
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       impressions / nullif(sum(impressions) OVER advertiser, 0) AS impression_share,
       views / nullif(sum(views) OVER advertiser, 0) AS view_share, first_date, last_date
FROM products WINDOW advertiser AS (PARTITION BY advertiser_id)
