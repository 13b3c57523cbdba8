SELECT * FROM published
UNION ALL
SELECT model, date::VARCHAR, advertiser_id, product_id, ctr, views FROM lists
