WITH achieved AS (
    SELECT model, l.date, l.advertiser_id, coalesce(sum(v.views / log2(list_rank + 1)), 0) AS dcg
    FROM lists l
    LEFT JOIN viewed v
        ON v.date = l.date + 1 AND v.advertiser_id = l.advertiser_id AND v.product_id = l.product_id
    GROUP BY ALL
), ideal AS (
    SELECT v.date - 1 AS date, advertiser_id, sum(views / log2(list_rank + 1)) AS best
    FROM view_lists v GROUP BY ALL
)
SELECT model, date, advertiser_id, dcg, coalesce(best, 0) AS ideal_dcg, dcg / best AS ndcg
FROM achieved LEFT JOIN ideal USING (date, advertiser_id)
