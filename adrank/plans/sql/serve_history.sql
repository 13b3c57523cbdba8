SELECT request_id, advertiser_id, product_id, ctr, views, day AS date
FROM api_requests JOIN stored USING (advertiser_id)
WHERE endpoint = 'history' AND day >= requested_at::DATE - 8
