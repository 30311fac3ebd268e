-- The earlier daily table with one week recomputed.
WITH computed AS (
    SELECT * FROM ${campaign_daily}
    WHERE event_date BETWEEN DATE '2025-10-18' AND DATE '2025-10-24'
)
SELECT * FROM computed
UNION ALL
SELECT * EXCLUDE updated_at
FROM ${rollup_scan} ANTI JOIN computed USING (campaign_id, event_date)
