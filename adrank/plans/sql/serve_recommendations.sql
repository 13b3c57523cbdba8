SELECT request_id, advertiser_id, spelling AS model, product_id, ctr, views, day AS date
FROM asked JOIN stored USING (model, advertiser_id, day)
