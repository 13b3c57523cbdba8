SELECT log, day AS date, count(*) AS row_count, count(DISTINCT advertiser_id) AS advertiser_count,
       count(DISTINCT product_id) AS product_count,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM logged GROUP BY log, day
