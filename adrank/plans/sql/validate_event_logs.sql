SELECT log, logged_at::DATE AS arrival_day,
       CASE WHEN coalesce(advertiser_id, '') = '' THEN 'missing_advertiser'
            WHEN coalesce(product_id, '') = '' THEN 'missing_product'
            WHEN day IS NULL THEN 'bad_date'
            WHEN log = 'ads_views' AND coalesce(type, '') NOT IN ('impression', 'click')
                THEN 'unknown_type'
            WHEN advertiser_id NOT IN (FROM active) THEN 'inactive_advertiser'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count,
       count(*) - count(DISTINCT (advertiser_id, product_id, type, date, logged_at, referrer))
           AS repeated_rows
FROM logged
GROUP BY 1, 2, 3
