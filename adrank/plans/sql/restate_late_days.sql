WITH early AS (
    SELECT IF(log = 'ads_views', 'topctr', 'topviews') AS model, date, advertiser_id, product_id,
           IF(log = 'ads_views',
              count(*) FILTER (type = 'click') / nullif(count(*) FILTER (type = 'impression'), 0),
              count(*)) AS old_metric
    FROM used WHERE logged_at IS NULL OR logged_at < date + INTERVAL 1 DAY
    GROUP BY log, date, advertiser_id, product_id
), first_edition AS (
    SELECT * FROM early WHERE old_metric IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model, date, advertiser_id ORDER BY old_metric DESC, product_id) <= 20
), final_edition AS (
    SELECT model, date, advertiser_id, product_id, coalesce(ctr, views) AS new_metric FROM lists
)
SELECT model, date, advertiser_id, product_id,
       CASE WHEN old_metric IS NULL THEN 'insert' WHEN new_metric IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       old_metric, new_metric
FROM first_edition FULL JOIN final_edition USING (model, date, advertiser_id, product_id)
WHERE old_metric IS DISTINCT FROM new_metric
