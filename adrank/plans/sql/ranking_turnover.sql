WITH members AS (
    SELECT model, advertiser_id, date, list(product_id) AS products FROM entries GROUP BY ALL
), successive AS (
    SELECT *, lag(date) OVER earlier AS previous_date, lag(products) OVER earlier AS previous,
           len(list_intersect(products, previous)) AS stayed
    FROM members WINDOW earlier AS (PARTITION BY model, advertiser_id ORDER BY date)
)
SELECT model, advertiser_id, date, previous_date, len(products) - stayed AS entered,
       len(previous) - stayed AS exited, stayed,
       (entered + exited) / (entered + exited + stayed) AS turnover
FROM successive WHERE previous_date IS NOT NULL
