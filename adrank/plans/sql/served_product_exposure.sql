SELECT model, advertiser_id, product_id, count(DISTINCT request_id) AS request_count,
       count(DISTINCT day) AS day_count,
       min(requested_at) AS first_served, max(requested_at) AS last_served
FROM asked JOIN stored USING (model, advertiser_id, day)
WHERE product_id IS NOT NULL
GROUP BY ALL
