WITH in_logs AS (
    SELECT advertiser_id, count(*) FILTER (log = 'ads_views') AS ads,
           count(*) FILTER (log = 'product_views') AS views, max(day) AS last_event_date
    FROM logged GROUP BY ALL
), in_tables AS (
    SELECT advertiser_id, count(*) AS listed, max(day) AS last_published_date
    FROM stored GROUP BY ALL
)
SELECT advertiser_id, a.advertiser_id IS NOT NULL AS active, coalesce(ads, 0) AS ad_rows,
       coalesce(views, 0) AS view_rows, coalesce(listed, 0) AS published_rows,
       last_event_date, last_published_date
FROM active a FULL JOIN in_logs USING (advertiser_id) FULL JOIN in_tables USING (advertiser_id)
WHERE advertiser_id <> ''
