SELECT CASE WHEN advertiser_id IS NULL THEN IF(week_start IS NULL, 'total', 'week')
            ELSE IF(week_start IS NULL, 'advertiser', 'advertiser_week') END AS grain,
       advertiser_id, week_start, sum(t.impressions)::BIGINT AS impressions,
       sum(t.clicks)::BIGINT AS clicks, sum(t.views)::BIGINT AS views,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(t.clicks) / nullif(sum(t.impressions), 0), 0) AS ctr
FROM (SELECT *, date - (isodow(date) - 1)::INT AS week_start FROM traffic) t
GROUP BY CUBE (advertiser_id, week_start)
HAVING count(*) > 0
