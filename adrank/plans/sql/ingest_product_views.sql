SELECT file_name, advertiser_id, product_id, day AS date
FROM event_records
WHERE feed = 'source product_views' AND well_formed AND day IS NOT NULL
  AND list_has_all(once, ['advertiser_id', 'product_id', 'date'])
