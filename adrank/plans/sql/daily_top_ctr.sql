SELECT advertiser_id, product_id, ctr, list_rank FROM ctr_lists WHERE date = DATE '2024-05-05'
