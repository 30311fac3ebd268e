-- What a refresh would do to the earlier hourly table.
SELECT campaign_id, event_hour,
    CASE
        WHEN s.spend IS NULL THEN 'insert' WHEN c.spend IS NULL THEN 'orphan' ELSE 'update'
    END AS change_kind,
    coalesce(c.impressions, 0) - coalesce(s.impressions, 0) AS impressions_delta,
    coalesce(c.clicks, 0) - coalesce(s.clicks, 0) AS clicks_delta,
    (coalesce(c.spend, 0) - coalesce(s.spend, 0))::DECIMAL(20, 4) AS spend_delta
FROM ${campaign_hourly} c FULL JOIN ${stored_hours} s USING (campaign_id, event_hour)
WHERE (c.impressions, c.clicks, c.spend) IS DISTINCT FROM (s.impressions, s.clicks, s.spend)
