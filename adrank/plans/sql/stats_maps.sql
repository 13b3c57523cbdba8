SELECT stat, row_number() OVER (PARTITION BY stat ORDER BY entry_key DESC)::INT - 1 AS place,
       entry_key, entry_value
FROM stat_entries
