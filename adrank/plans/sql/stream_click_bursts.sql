WITH gaps AS (
    SELECT advertiser_id, product_id, logged_at,
           logged_at > lag(logged_at) OVER product + INTERVAL 60 SECONDS AS starts_run
    FROM attributed WHERE type = 'click' AND logged_at IS NOT NULL
    WINDOW product AS (PARTITION BY advertiser_id, product_id ORDER BY logged_at)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
        PARTITION BY advertiser_id, product_id ORDER BY logged_at) AS run
    FROM gaps
)
SELECT advertiser_id, product_id, min(logged_at) AS first_click, max(logged_at) AS last_click,
       count(*) AS clicks
FROM runs GROUP BY advertiser_id, product_id, run HAVING count(*) >= 10
