SELECT model, day AS date, advertiser_id, product_id, ctr, views FROM stored s
WHERE EXISTS (FROM api_requests r WHERE endpoint = 'history' AND r.advertiser_id = s.advertiser_id
                                    AND s.day >= requested_at::DATE - 8)
