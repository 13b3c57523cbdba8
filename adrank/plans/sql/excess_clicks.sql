SELECT t.date, t.advertiser_id, t.product_id, t.impressions, t.clicks,
       IF(t.impressions = 0, 'no_impressions', 'ctr_above_one') AS finding,
       coalesce(s.impressions, 0) AS previous_impressions,
       t.clicks / sum(t.clicks) OVER (PARTITION BY t.date, t.advertiser_id) AS click_share
FROM traffic t
LEFT JOIN shown s
    ON s.date = t.date - 1 AND s.advertiser_id = t.advertiser_id AND s.product_id = t.product_id
QUALIFY t.clicks > t.impressions
