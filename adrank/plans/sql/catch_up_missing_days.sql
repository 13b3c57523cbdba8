SELECT * EXCLUDE (list_rank) FROM lists l
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'
  AND NOT EXISTS (FROM stored s WHERE s.model = l.model AND s.day = l.date)
