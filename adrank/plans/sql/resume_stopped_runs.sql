WITH calendar AS (
    SELECT model, last_of_first, DATE '2024-05-01' + unnest(range(21))::INT AS date
    FROM (VALUES ('topctr', DATE '2024-05-11'), ('topviews', DATE '2024-05-10'))
        AS stops(model, last_of_first)
)
SELECT model, date, IF(date <= last_of_first, 1, 2) AS attempt, count(product_id) AS row_count,
       count(DISTINCT advertiser_id) AS advertiser_count,
       coalesce(sum(coalesce(ctr, views)), 0) AS metric_sum
FROM calendar LEFT JOIN lists USING (model, date)
GROUP BY ALL
