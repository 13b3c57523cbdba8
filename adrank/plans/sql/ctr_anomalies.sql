WITH totals AS (
    SELECT advertiser_id, date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM traffic GROUP BY ALL
), expectations AS (
    SELECT advertiser_id, d.date, d.impressions, d.clicks,
           d.impressions * sum(p.clicks) / nullif(sum(p.impressions), 0) AS expected_clicks
    FROM totals d JOIN totals p USING (advertiser_id)
    WHERE p.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY advertiser_id, d.date, d.impressions, d.clicks
)
SELECT *, (clicks - expected_clicks) / sqrt(expected_clicks) AS z_score
FROM expectations WHERE round(expected_clicks, 9) >= 1 AND abs(round(z_score, 9)) > 3
