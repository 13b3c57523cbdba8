-- The definitions that the other files build on. `day` is null unless `date` is exactly a real
-- yyyy-MM-dd day.
WITH active AS (
    SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id <> ''
), both_logs AS (
    SELECT 'ads_views' AS log, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS log, * FROM product_views
), logged AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS day
    FROM both_logs
), any_ads AS (
    SELECT day AS date, advertiser_id, product_id, type FROM logged
    WHERE day IS NOT NULL AND advertiser_id <> '' AND product_id <> ''
), any_shown AS (
    SELECT * EXCLUDE (type), count(*) AS impressions
    FROM any_ads WHERE type = 'impression' GROUP BY ALL
), any_clicked AS (
    SELECT * EXCLUDE (type), count(*) AS clicks FROM any_ads WHERE type = 'click' GROUP BY ALL
), attributed AS (
    SELECT * FROM logged WHERE product_id <> '' AND advertiser_id IN (FROM active)
), used AS (
    SELECT log, day AS date, advertiser_id, product_id, type, logged_at
    FROM attributed WHERE day IS NOT NULL
), traffic AS (
    SELECT date, advertiser_id, product_id,
           count(*) FILTER (type = 'impression') AS impressions,
           count(*) FILTER (type = 'click') AS clicks,
           count(*) FILTER (log = 'product_views') AS views
    FROM used WHERE log = 'product_views' OR type IN ('impression', 'click')
    GROUP BY ALL
), shown AS (
    SELECT date, advertiser_id, product_id, count(*) AS impressions
    FROM used WHERE type = 'impression' GROUP BY ALL
), clicked AS (
    SELECT date, advertiser_id, product_id, count(*) AS clicks
    FROM used WHERE type = 'click' GROUP BY ALL
), viewed AS (
    SELECT date, advertiser_id, product_id, count(*) AS views
    FROM used WHERE log = 'product_views' GROUP BY ALL
), scores AS (
    SELECT date, advertiser_id, product_id, impressions, coalesce(c.clicks, 0) AS clicks,
           coalesce(c.clicks, 0) / impressions AS ctr
    FROM shown LEFT JOIN clicked c USING (date, advertiser_id, product_id)
), ctr_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id)::INT AS list_rank
    FROM scores QUALIFY list_rank <= 20
), view_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, advertiser_id ORDER BY views DESC, product_id)::INT AS list_rank
    FROM viewed QUALIFY list_rank <= 20
), lists AS (
    SELECT 'topctr' AS model, date, advertiser_id, product_id, ctr, NULL::BIGINT AS views, list_rank
    FROM ctr_lists
    UNION ALL
    SELECT 'topviews', date, advertiser_id, product_id, NULL, views, list_rank FROM view_lists
), published AS (
    SELECT 'topctr' AS model, date, advertiser_id, product_id, ctr, NULL::BIGINT AS views
    FROM published_ctr
    UNION ALL
    SELECT 'topviews', date, advertiser_id, product_id, NULL, views FROM published_views
), stored AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS day,
           CASE WHEN isfinite(ctr) THEN ctr ELSE views::DOUBLE END AS metric
    FROM published
), entries AS (
    SELECT model, day AS date, advertiser_id, product_id,
           max(ctr) AS ctr, max(views) AS views, max(metric) AS metric, count(*) AS copies
    FROM stored
    WHERE day IS NOT NULL AND metric IS NOT NULL
      AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY model, day, advertiser_id, product_id
), product_figures AS (
    SELECT product_id, count(views) AS view_rows, max(views) AS max_views,
           count(ctr) AS ctr_rows, avg(ctr) AS avg_ctr
    FROM stored WHERE metric IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
), day_figures AS (
    SELECT day AS date, sum(views)::BIGINT AS total_views, avg(ctr) AS avg_ctr
    FROM stored WHERE metric IS NOT NULL AND day IS NOT NULL GROUP BY day
), stat_entries AS (
    (SELECT 'most_viewed_product' AS stat, product_id AS entry_key, max_views::DOUBLE AS entry_value
     FROM product_figures WHERE view_rows > 0 ORDER BY max_views DESC, product_id LIMIT 1)
    UNION ALL
    (SELECT 'highest_avg_ctr_product', product_id, avg_ctr
     FROM product_figures WHERE ctr_rows > 0 ORDER BY round(avg_ctr, 12) DESC, product_id LIMIT 1)
    UNION ALL
    (SELECT 'highest_views_day', date::VARCHAR, total_views
     FROM day_figures WHERE total_views IS NOT NULL ORDER BY total_views DESC, date LIMIT 1)
    UNION ALL
    SELECT 'avg_ctr_day', date::VARCHAR, avg_ctr FROM day_figures WHERE avg_ctr IS NOT NULL
), asked AS (
    SELECT request_id, requested_at, advertiser_id, model AS spelling,
           CASE WHEN regexp_full_match(model, '[A-Za-z]+') AND lower(model) IN ('topctr', 'topviews')
                THEN lower(model) END AS model,
           requested_at::DATE - 1 AS day
    FROM api_requests WHERE endpoint = 'recommendations'
), delivered_days AS (
    SELECT file_name, body,
           'top' || regexp_extract(file_name, '/top_(ctr|views)_[^/]*$', 1) AS model,
           regexp_extract(file_name, '/top_(?:ctr|views)_(\d{4}-\d\d-\d\d)\.csv$', 1) AS date
    FROM ranking_files WHERE try_cast(date AS DATE) IS NOT NULL AND date >= '0001'
), file_lines AS (
    SELECT feed, file_name, rtrim(unnest(parts), chr(13)) AS line,
           generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
          FROM (SELECT 'source ' || feed AS feed, file_name, body FROM source_files
                UNION ALL SELECT model, file_name, body FROM delivered_days))
), file_fields AS (
    SELECT feed, file_name, place,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(IF(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM file_lines WHERE line <> ''
), records AS (
    -- `once` holds the names that the header has exactly once.
    SELECT *, coalesce(len(fields) = len(header), false) AS well_formed,
           coalesce([a FOR a IN header IF len([b FOR b IN header IF a = b]) = 1], []) AS once,
           fields[list_position(header, 'advertiser_id')] AS advertiser_id,
           fields[list_position(header, 'product_id')] AS product_id
    FROM (SELECT *, first(fields) OVER file AS header FROM file_fields
          WINDOW file AS (PARTITION BY feed, file_name ORDER BY place)
          QUALIFY row_number() OVER file > 1)
), event_records AS (
    SELECT *, fields[list_position(header, 'type')] AS type,
           fields[list_position(header, 'date')] AS date,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day
    FROM records
), delivered AS (
    SELECT model, date, advertiser_id, product_id,
           CASE WHEN model = 'topctr' AND regexp_full_match(text, '[-+0-9.eE]+')
                THEN try_cast(text AS DOUBLE) END AS ctr,
           CASE WHEN model = 'topviews' AND regexp_full_match(text, '[-+]?\d+')
                THEN try_cast(text AS BIGINT) END AS views
    FROM (SELECT *, IF(model = 'topctr', 'CTR', 'views') AS metric_name,
                 fields[list_position(header, metric_name)] AS text
          FROM records JOIN delivered_days USING (file_name) WHERE feed = model)
    WHERE well_formed AND list_has_all(once, ['advertiser_id', 'product_id', metric_name])
      AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
      AND (isfinite(ctr) OR views IS NOT NULL)
)
