SELECT log, advertiser_id, nullif(product_id, '') AS product_id, nullif(type, '') AS type,
       day AS date, logged_at, nullif(referrer, '') AS referrer
FROM logged WHERE day = DATE '2024-05-05' AND advertiser_id IN (FROM active)
