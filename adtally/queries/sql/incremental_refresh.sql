-- The earlier daily table with only the days that got new arrivals recomputed.
WITH touched AS (
    SELECT campaign_id, event_date
    FROM ${dated_events}
    WHERE created_at > ALL (SELECT updated_at FROM ${rollup_scan})
), computed AS (
    SELECT *, TIMESTAMP '2025-11-15' AS updated_at
    FROM ${campaign_daily} SEMI JOIN touched USING (campaign_id, event_date)
)
SELECT * FROM computed
UNION ALL
SELECT * FROM ${rollup_scan} ANTI JOIN computed USING (campaign_id, event_date)
