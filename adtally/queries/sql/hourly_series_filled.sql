-- Hourly series without gaps, with a trailing day and running spend.
WITH hourly AS ${campaign_hourly},
grid AS (
    SELECT campaign_id,
        unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
    FROM hourly
    GROUP BY campaign_id
), filled AS (
    SELECT campaign_id, event_hour, coalesce(h.impressions, 0) AS impressions,
        coalesce(h.clicks, 0) AS clicks, coalesce(h.spend, 0) AS spend,
        h.spend IS NOT NULL AS has_events
    FROM grid LEFT JOIN hourly h USING (campaign_id, event_hour)
)
SELECT *,
    (sum(impressions) OVER (so_far ROWS 23 PRECEDING))::BIGINT AS impressions_24h,
    (sum(spend) OVER so_far)::DECIMAL(20, 4) AS spend_to_date
FROM filled
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY event_hour)
