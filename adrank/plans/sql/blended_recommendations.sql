WITH fused AS (
    SELECT date, advertiser_id, product_id, c.list_rank AS ctr_rank, v.list_rank AS views_rank,
           coalesce(1 / (60 + ctr_rank), 0) + coalesce(1 / (60 + views_rank), 0) AS score
    FROM ctr_lists c FULL JOIN view_lists v USING (date, advertiser_id, product_id)
)
SELECT *, row_number() OVER (
    PARTITION BY date, advertiser_id ORDER BY round(score, 12) DESC, product_id)::INT AS list_rank
FROM fused QUALIFY list_rank <= 20
