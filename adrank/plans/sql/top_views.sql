SELECT advertiser_id, product_id, views, date FROM view_lists
