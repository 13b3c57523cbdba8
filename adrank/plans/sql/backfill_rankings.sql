SELECT * EXCLUDE (list_rank) FROM lists WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'
