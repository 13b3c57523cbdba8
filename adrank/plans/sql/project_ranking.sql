SELECT model, date, advertiser_id, product_id, coalesce(ctr, views) AS metric FROM lists
