WITH audited AS (
    SELECT model, date, advertiser_id, count(*) AS row_count, [
        IF(count(*) > 20, 'too_long', NULL),
        IF(count(product_id) > count(DISTINCT product_id), 'repeated_product', NULL),
        IF(bool_or(coalesce(advertiser_id, '') = '' OR coalesce(product_id, '') = ''),
           'missing_id', NULL),
        IF(bool_or(metric IS NULL OR metric < 0 OR views = 0), 'bad_metric', NULL),
        IF(count(day) = 0, 'bad_date', NULL),
        IF(bool_or(unlisted), 'inactive_advertiser', NULL)
    ] AS findings
    FROM (SELECT *, s.advertiser_id IS NOT NULL AND NOT EXISTS (
              FROM advertisers a WHERE a.advertiser_id = s.advertiser_id) AS unlisted
          FROM stored s)
    GROUP BY model, date, advertiser_id
)
SELECT * FROM (SELECT model, date, advertiser_id, unnest(findings) AS finding, row_count FROM audited)
WHERE finding IS NOT NULL
