SELECT advertiser_id, model, product_id, ctr, views, date FROM published
