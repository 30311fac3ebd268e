-- The earlier hourly table with every computed hour merged in.
WITH computed AS ${campaign_hourly}
SELECT * FROM computed
UNION ALL
SELECT * FROM ${stored_hours} ANTI JOIN computed USING (campaign_id, event_hour)
