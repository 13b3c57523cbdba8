SELECT * FROM stat_entries
