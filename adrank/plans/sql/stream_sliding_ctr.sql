WITH windows AS (
    SELECT time_bucket(INTERVAL 6 HOURS, logged_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start, advertiser_id, type
    FROM attributed WHERE type IN ('impression', 'click') AND logged_at IS NOT NULL
)
SELECT window_start, advertiser_id, count(*) FILTER (type = 'impression') AS impressions,
       count(*) FILTER (type = 'click') AS clicks, coalesce(clicks / nullif(impressions, 0), 0) AS ctr
FROM windows GROUP BY window_start, advertiser_id
