SELECT * FROM any_shown LEFT JOIN any_clicked USING (date, advertiser_id, product_id)
