WITH next_list AS (
    SELECT DISTINCT advertiser_id FROM records
    WHERE feed = 'source advertiser_ids' AND well_formed AND list_contains(once, 'advertiser_id')
      AND advertiser_id IS NOT NULL
)
SELECT *, 'added' AS change FROM (FROM next_list EXCEPT FROM active)
UNION ALL
SELECT *, 'removed' FROM (FROM active EXCEPT FROM next_list)
UNION ALL
SELECT *, 'kept' FROM (FROM active INTERSECT FROM next_list)
