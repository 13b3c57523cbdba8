SELECT * EXCLUDE (list_rank) FROM lists WHERE date = DATE '2024-05-05'
UNION ALL
SELECT model, day, advertiser_id, product_id, ctr, views FROM stored WHERE day = DATE '2024-05-05'
