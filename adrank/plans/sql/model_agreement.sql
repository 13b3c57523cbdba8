WITH products AS (
    SELECT date, advertiser_id, product_id, max(ctr) AS ctr, max(views) AS views
    FROM entries GROUP BY ALL
), overlap AS (
    SELECT date, advertiser_id, count(ctr) AS ctr_products, count(views) AS view_products,
           count(ctr + views) AS shared_products, count(ctr + views) / count(*) AS jaccard
    FROM products GROUP BY ALL
), pairs AS (
    SELECT date, advertiser_id,
           count(*) FILTER (a.ctr > b.ctr AND a.views > b.views) AS concordant,
           count(*) FILTER (a.ctr > b.ctr AND a.views < b.views) AS discordant
    FROM products a JOIN products b USING (date, advertiser_id) GROUP BY ALL
)
SELECT * FROM overlap JOIN pairs USING (date, advertiser_id)
