SELECT model, day AS date, advertiser_id, product_id, ctr, views
FROM stored SEMI JOIN asked USING (model, advertiser_id, day)
