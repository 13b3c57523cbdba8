SELECT * EXCLUDE (metric) FROM entries
QUALIFY row_number() OVER (
    PARTITION BY model, date, advertiser_id ORDER BY ctr DESC, views DESC, product_id) <= 20
