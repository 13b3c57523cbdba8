SELECT * FROM published WHERE date IS DISTINCT FROM '2024-05-05'
UNION ALL
SELECT model, date::VARCHAR, advertiser_id, product_id, ctr, views FROM lists
WHERE date = DATE '2024-05-05'
