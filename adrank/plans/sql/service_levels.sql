WITH judged AS (
    SELECT requested_at::DATE AS request_day, endpoint,
           CASE WHEN endpoint = 'stats' THEN 'answered'
                WHEN request_id IN (SELECT request_id FROM asked WHERE model IS NULL) THEN 'invalid'
                WHEN request_id IN (
                    SELECT request_id FROM asked JOIN stored USING (model, advertiser_id, day)
                ) THEN 'answered'
                WHEN endpoint = 'history' AND EXISTS (
                    FROM stored WHERE advertiser_id = r.advertiser_id AND day >= requested_at::DATE - 8
                ) THEN 'answered'
                WHEN advertiser_id IN (FROM advertisers) THEN 'missed'
                ELSE 'unknown' END AS outcome
    FROM api_requests r WHERE endpoint IN ('recommendations', 'history', 'stats')
)
SELECT request_day, endpoint,
       count(*) FILTER (outcome = 'answered') AS answered,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'unknown') AS unknown_advertiser,
       count(*) FILTER (outcome = 'missed') AS missed,
       answered / nullif(answered + missed, 0) AS availability
FROM judged GROUP BY request_day, endpoint
