SELECT * FROM published UNION ALL SELECT * FROM delivered
