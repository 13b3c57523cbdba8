SELECT * FROM ads_views WHERE type IN ('impression', 'click')
