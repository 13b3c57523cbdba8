SELECT log, advertiser_id, product_id, type, day AS date, logged_at, referrer
FROM logged WHERE day = DATE '2024-05-05'
