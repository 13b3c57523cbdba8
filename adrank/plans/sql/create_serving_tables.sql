SELECT model, day AS date, advertiser_id, product_id, ctr, views FROM stored WHERE day IS NOT NULL
