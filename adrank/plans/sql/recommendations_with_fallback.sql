SELECT request_id, advertiser_id, model, product_id, metric, date,
       (requested_at::DATE - date)::INT AS age_days
FROM asked JOIN entries USING (model, advertiser_id)
WHERE date <= day
QUALIFY date = max(date) OVER (PARTITION BY request_id)
