SELECT log, day AS date, advertiser_id, count(*) AS row_count, max(logged_at) AS last_logged
FROM logged WHERE day IS NOT NULL AND advertiser_id IN (FROM active)
GROUP BY log, day, advertiser_id
