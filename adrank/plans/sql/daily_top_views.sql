SELECT advertiser_id, product_id, views, list_rank FROM view_lists WHERE date = DATE '2024-05-05'
