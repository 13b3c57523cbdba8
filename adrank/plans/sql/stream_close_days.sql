SELECT date, advertiser_id, count(*) FILTER (on_time AND type = 'impression') AS impressions,
       count(*) FILTER (on_time AND type = 'click') AS clicks,
       count(*) FILTER (on_time IS NOT TRUE) AS late_rows
FROM (SELECT *, logged_at < date + INTERVAL 26 HOURS AS on_time FROM used WHERE log = 'ads_views')
GROUP BY ALL
