WITH windows AS (
    SELECT d.date, advertiser_id, product_id,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM (SELECT DISTINCT date, advertiser_id FROM shown) d JOIN traffic t USING (advertiser_id)
    WHERE t.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL
)
SELECT *, clicks / impressions AS ctr, row_number() OVER (
    PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id)::INT AS list_rank
FROM windows WHERE impressions > 0 QUALIFY list_rank <= 20
