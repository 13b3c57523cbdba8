SELECT * EXCLUDE (day, metric) FROM stored
WHERE day IS NULL OR day NOT BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'
UNION ALL
SELECT model, date::VARCHAR, advertiser_id, product_id, ctr, views FROM lists
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'
