SELECT request_id,
       CASE WHEN a.model IS NULL THEN 400 WHEN count(s.day) = 0 THEN 404 ELSE 200 END AS status,
       count(s.day) AS row_count,
       first(product_id ORDER BY metric DESC, product_id)
           FILTER (product_id IS NOT NULL AND metric IS NOT NULL) AS best_product_id
FROM asked a LEFT JOIN stored s USING (model, advertiser_id, day)
GROUP BY request_id, a.model
