SELECT advertiser_id, product_id, ctr, views, day AS date
FROM stored WHERE day >= DATE '2024-04-29' AND advertiser_id IS NOT NULL
