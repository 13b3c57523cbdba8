SELECT request_id, requested_at::DATE - 1 AS list_date, requested_at::DATE - 8 AS history_start
FROM api_requests
