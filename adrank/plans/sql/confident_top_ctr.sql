WITH trials AS (
    SELECT *, impressions::DOUBLE AS n, least(ctr, 1) AS p, 1.96::DOUBLE AS z FROM scores
)
SELECT date, advertiser_id, product_id, impressions, clicks,
       IF(clicks = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                         / (1 + z * z / n)) AS score,
       row_number() OVER (PARTITION BY date, advertiser_id
                          ORDER BY round(score, 12) DESC, product_id)::INT AS list_rank
FROM trials QUALIFY list_rank <= 20
