SELECT *, sum(row_count) OVER (PARTITION BY log, date ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY log, date) AS complete_share
FROM (SELECT log, date, (logged_at::DATE - date)::INT AS delay_days, count(*) AS row_count
      FROM used WHERE logged_at IS NOT NULL GROUP BY ALL)
