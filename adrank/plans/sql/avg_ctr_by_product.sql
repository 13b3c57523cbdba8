SELECT product_id, avg_ctr FROM product_figures WHERE ctr_rows > 0
