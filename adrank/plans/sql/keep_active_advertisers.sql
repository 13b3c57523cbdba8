SELECT * FROM both_logs WHERE advertiser_id IN (FROM active)
