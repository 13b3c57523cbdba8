SELECT * REPLACE (coalesce(clicks, 0) AS clicks)
FROM any_shown LEFT JOIN any_clicked USING (date, advertiser_id, product_id)
