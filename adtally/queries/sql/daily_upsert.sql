-- The earlier daily table with every computed day merged in.
WITH computed AS (SELECT *, TIMESTAMP '2025-11-15' AS updated_at FROM ${campaign_daily})
SELECT * FROM computed
UNION ALL
SELECT * FROM ${rollup_scan} ANTI JOIN computed USING (campaign_id, event_date)
