WITH weeks AS (
    SELECT v.date, v.advertiser_id, v.product_id, v.views,
           coalesce(sum(p.views), 0)::BIGINT AS prior_views
    FROM viewed v
    LEFT JOIN viewed p ON p.advertiser_id = v.advertiser_id AND p.product_id = v.product_id
                      AND p.date BETWEEN v.date - 7 AND v.date - 1
    GROUP BY ALL
)
SELECT *, (7 * views + 7) / (prior_views + 7) AS growth, row_number() OVER (
    PARTITION BY date, advertiser_id ORDER BY growth DESC, product_id)::INT AS list_rank
FROM weeks WHERE growth > 1 QUALIFY list_rank <= 20
