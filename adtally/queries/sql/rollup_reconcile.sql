-- Campaign-days on which the earlier daily and hourly tables disagree.
WITH h AS (
    SELECT campaign_id, event_hour::DATE AS event_date, sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks, sum(spend)::DECIMAL(20, 4) AS spend
    FROM ${stored_hours}
    GROUP BY ALL
)
SELECT campaign_id, event_date,
    CASE
        WHEN h.clicks IS NULL THEN 'daily_only'
        WHEN d.clicks IS NULL THEN 'hourly_only'
        ELSE 'differs'
    END AS finding,
    d.impressions AS daily_impressions, d.clicks AS daily_clicks, d.total_spend AS daily_spend,
    h.impressions AS hourly_impressions, h.clicks AS hourly_clicks, h.spend AS hourly_spend
FROM ${rollup_scan} d FULL JOIN h USING (campaign_id, event_date)
WHERE (d.impressions, d.clicks, d.total_spend) IS DISTINCT FROM (h.impressions, h.clicks, h.spend)
