WITH judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(once, ['advertiser_id', 'product_id', 'type', 'date']) THEN 'bad_header'
        WHEN NOT well_formed THEN 'malformed'
        WHEN day IS NULL THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM event_records WHERE feed = 'source ads_views'
)
SELECT file_name, status, advertiser_id, product_id, type, day AS date
FROM judged WHERE status IN ('ok', 'bad_date')
UNION ALL
SELECT file_name, status, NULL, NULL, NULL, NULL
FROM judged WHERE status IN ('bad_header', 'malformed')
