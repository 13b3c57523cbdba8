SELECT request_id, spelling, model FROM asked
