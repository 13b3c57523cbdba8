SELECT day AS date, advertiser_id, product_id, count(*) AS views FROM logged
WHERE log = 'product_views' AND day IS NOT NULL AND advertiser_id <> '' AND product_id <> ''
GROUP BY ALL
