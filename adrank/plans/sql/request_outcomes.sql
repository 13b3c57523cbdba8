WITH sizes AS (
    SELECT request_id, count(*) AS row_count
    FROM asked JOIN stored USING (model, advertiser_id, day) GROUP BY ALL
    UNION ALL
    SELECT request_id, count(*) FROM api_requests JOIN stored USING (advertiser_id)
    WHERE endpoint = 'history' AND day >= requested_at::DATE - 8 GROUP BY ALL
    UNION ALL
    SELECT request_id, 1 FROM api_requests WHERE endpoint = 'stats'
)
SELECT request_id,
       CASE WHEN request_id IN (SELECT request_id FROM asked WHERE model IS NULL) THEN 400
            WHEN sizes.row_count IS NULL THEN 404 ELSE 200 END AS status,
       coalesce(sizes.row_count, 0) AS row_count
FROM api_requests LEFT JOIN sizes USING (request_id)
