WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC) AS place
    FROM viewed
)
SELECT date, depth, count(*) FILTER (place <= depth) AS listed_rows,
       (sum(views) FILTER (place <= depth))::BIGINT AS covered_views,
       sum(views) FILTER (place <= depth) / sum(views) AS coverage,
       count(*) FILTER (place = depth + 1) AS cut_lists
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS depth FROM placed)
GROUP BY date, depth
