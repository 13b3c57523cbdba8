SELECT advertiser_id, model, product_id, ctr, views, day AS date
FROM stored WHERE day = DATE '2024-05-06' AND advertiser_id IS NOT NULL
