SELECT advertiser_id, product_id, ctr, views, day AS date FROM stored WHERE day IS NOT NULL
