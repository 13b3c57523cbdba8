SELECT * REPLACE (coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks),
       coalesce(clicks / impressions, 0) AS ctr
FROM any_shown FULL JOIN any_clicked USING (date, advertiser_id, product_id)
