SELECT entry_key::DATE AS date, entry_value::BIGINT AS total_views
FROM stat_entries WHERE stat = 'highest_views_day'
