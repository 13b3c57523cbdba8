SELECT l.date AS date_text, count(*) AS row_count, day AS date, day::VARCHAR AS iso_text
FROM logged l GROUP BY l.date, day
