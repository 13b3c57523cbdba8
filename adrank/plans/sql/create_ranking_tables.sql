SELECT * EXCLUDE (list_rank) FROM lists
