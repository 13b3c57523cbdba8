SELECT * EXCLUDE (list_rank) FROM lists WHERE date = DATE '2024-05-05'
