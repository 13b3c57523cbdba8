SELECT entry_key AS product_id, entry_value AS avg_ctr
FROM stat_entries WHERE stat = 'highest_avg_ctr_product'
