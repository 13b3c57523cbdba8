SELECT product_id, max_views FROM product_figures WHERE view_rows > 0
