SELECT 'after_failure' AS phase, model, date, count(*) AS row_count FROM published GROUP BY ALL
UNION ALL
SELECT 'after_retry', model, date, count(*) FROM (FROM published UNION ALL FROM delivered)
GROUP BY ALL
