WITH loads AS (
    SELECT date, advertiser_id, product_id, min(number) AS first_load, max(number) AS last_load
    FROM (SELECT *, CASE WHEN logged_at IS NULL OR logged_at < TIMESTAMP '2024-05-08' THEN 1
                         WHEN logged_at < TIMESTAMP '2024-05-15' THEN 2 ELSE 3 END AS number
          FROM used WHERE log = 'product_views' OR type IN ('impression', 'click'))
    GROUP BY ALL
)
SELECT * FROM traffic JOIN loads USING (date, advertiser_id, product_id)
