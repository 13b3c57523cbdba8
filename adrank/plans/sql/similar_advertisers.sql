WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM (SELECT DISTINCT advertiser_id, product_id FROM viewed)
), pairs AS (
    SELECT a.advertiser_id, b.advertiser_id AS peer_id, count(*) AS shared_products,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM carried a JOIN carried b USING (product_id)
    WHERE a.advertiser_id <> b.advertiser_id
    GROUP BY a.advertiser_id, b.advertiser_id, a.size, b.size
)
SELECT *, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY jaccard DESC, peer_id)::INT AS peer_rank
FROM pairs QUALIFY peer_rank <= 20
