SELECT c.date, c.advertiser_id, c.product_id, c.logged_at AS clicked_at, i.logged_at AS shown_at,
       i.date AS impression_date,
       (epoch_us(c.logged_at) - epoch_us(i.logged_at)) // 1000000 AS delay_seconds
FROM (FROM used WHERE type = 'click' AND logged_at IS NOT NULL) c
ASOF LEFT JOIN (
    SELECT advertiser_id, product_id, logged_at, max(date) AS date
    FROM used WHERE type = 'impression' AND logged_at IS NOT NULL GROUP BY ALL
) i ON c.advertiser_id = i.advertiser_id AND c.product_id = i.product_id
   AND c.logged_at >= i.logged_at
