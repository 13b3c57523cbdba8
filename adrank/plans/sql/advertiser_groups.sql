WITH RECURSIVE carried AS (
    SELECT DISTINCT advertiser_id, product_id FROM used
), links AS (
    SELECT DISTINCT a.advertiser_id AS here, b.advertiser_id AS there
    FROM carried a JOIN carried b USING (product_id)
), reached(advertiser_id, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = advertiser_id WHERE origin < there
), members AS (
    SELECT advertiser_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT advertiser_id) AS group_size,
           count(DISTINCT product_id) AS group_products
    FROM members JOIN carried USING (advertiser_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
