SELECT * FROM published ANTI JOIN delivered_days USING (model, date)
UNION ALL
SELECT * FROM delivered
