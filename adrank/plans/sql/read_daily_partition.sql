SELECT log, advertiser_id, product_id, type, logged_at, referrer, day AS date
FROM logged WHERE day = DATE '2024-05-05'
