SELECT nullif(advertiser_id, '') AS advertiser_id, nullif(product_id, '') AS product_id,
       nullif(type, '') AS type, day AS date, logged_at, nullif(referrer, '') AS referrer
FROM logged WHERE log = 'ads_views'
