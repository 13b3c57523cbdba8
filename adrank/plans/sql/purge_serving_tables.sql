SELECT * EXCLUDE (day, metric),
       CASE WHEN day IS NULL THEN 'bad_date' WHEN day < DATE '2024-04-29' THEN 'expired'
            WHEN advertiser_id IN (SELECT advertiser_id FROM advertisers) THEN 'kept'
            ELSE 'inactive' END AS outcome
FROM stored
