WITH members AS (
    SELECT model, date, advertiser_id, list(product_id) AS products FROM lists GROUP BY ALL
), totals AS (
    SELECT model, m.date, count(DISTINCT m.advertiser_id) AS list_count,
           coalesce(sum(clicks), 0)::BIGINT AS next_clicks,
           coalesce(sum(clicks) FILTER (product_id IN products), 0)::BIGINT AS hit_clicks,
           coalesce(sum(views), 0)::BIGINT AS next_views,
           coalesce(sum(views) FILTER (product_id IN products), 0)::BIGINT AS hit_views
    FROM members m LEFT JOIN traffic t ON t.advertiser_id = m.advertiser_id AND t.date = m.date + 1
    GROUP BY ALL
)
SELECT *, hit_clicks / nullif(next_clicks, 0) AS click_recall,
       hit_views / nullif(next_views, 0) AS view_recall
FROM totals
