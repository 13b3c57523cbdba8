SELECT * EXCLUDE (list_rank) FROM ctr_lists
