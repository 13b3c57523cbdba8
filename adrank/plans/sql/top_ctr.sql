SELECT advertiser_id, product_id, ctr, date FROM ctr_lists
