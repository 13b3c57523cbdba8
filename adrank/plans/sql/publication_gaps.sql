WITH span AS (
    SELECT min(date) AS first_day, max(date) AS last_day FROM entries
), listed AS (
    SELECT DISTINCT model, advertiser_id, date FROM entries WHERE advertiser_id IN (FROM active)
), starts AS (
    -- A gap starts on a day without a list that opens the span or follows a list.
    SELECT unnest(['topctr', 'topviews']) AS model, advertiser_id, first_day AS first_date
    FROM active, span
    UNION SELECT model, advertiser_id, date + 1 FROM listed
    EXCEPT FROM listed
)
SELECT model, advertiser_id, first_date,
       coalesce(min(date) FILTER (date > first_date) - 1, last_day) AS last_date,
       (last_date - first_date + 1)::INT AS day_count
FROM starts LEFT JOIN listed USING (model, advertiser_id), span
WHERE first_date <= last_day
GROUP BY model, advertiser_id, first_date, last_day
