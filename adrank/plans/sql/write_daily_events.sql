SELECT log, advertiser_id, product_id, type, logged_at, referrer, day AS date
FROM logged WHERE day IS NOT NULL AND advertiser_id IN (FROM active)
