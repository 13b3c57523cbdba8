WITH runs AS (
    SELECT model, advertiser_id, product_id, count(*) AS size, min(date) AS start, max(date) AS stop
    FROM (SELECT *, date - row_number() OVER (
              PARTITION BY model, advertiser_id, product_id ORDER BY date)::INT AS run
          FROM entries)
    GROUP BY model, advertiser_id, product_id, run
)
SELECT model, advertiser_id, product_id, sum(size)::BIGINT AS days_listed, count(*) AS streak_count,
       max(size) AS longest_days, first(start ORDER BY size DESC, start) AS longest_start,
       max(stop) AS last_date
FROM runs GROUP BY ALL
