SELECT entry_key AS product_id, entry_value::BIGINT AS max_views
FROM stat_entries WHERE stat = 'most_viewed_product'
