SELECT model, date, advertiser_id, product_id, coalesce(l.ctr, l.views) AS expected,
       e.metric AS stored,
       CASE WHEN e.metric IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
            WHEN abs(expected - e.metric) <= 1e-9 THEN 'match' ELSE 'differs' END AS status
FROM lists l FULL JOIN entries e USING (model, date, advertiser_id, product_id)
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-06'
