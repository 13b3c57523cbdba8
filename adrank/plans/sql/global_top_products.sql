WITH products AS (
    SELECT date, product_id, sum(v.views)::BIGINT AS views, count(*) AS advertiser_count,
           first(advertiser_id ORDER BY v.views DESC, advertiser_id) AS lead_advertiser_id,
           max(v.views) / sum(v.views) AS lead_share
    FROM viewed v GROUP BY date, product_id
)
SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, product_id)::INT AS list_rank
FROM products QUALIFY list_rank <= 20
