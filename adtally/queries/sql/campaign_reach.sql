-- Lifetime distinct devices and average frequency.
WITH totals AS (
    SELECT campaign_id, count(DISTINCT device_id) AS unique_devices,
        count(DISTINCT (device_id, event_date)) AS total_device_days,
        count(DISTINCT device_id) FILTER (event_type = 'impression') AS reached,
        count(DISTINCT device_id) FILTER (event_type = 'click') AS clicking_devices,
        count(*) FILTER (event_type = 'impression') AS impressions
    FROM ${dated_events}
    GROUP BY ALL
)
SELECT campaign_id, unique_devices, total_device_days, reached AS reached_devices, clicking_devices,
    ((20000 * impressions + reached) // nullif(2 * reached, 0) * 0.0001)::DECIMAL(20, 4)
        AS avg_frequency
FROM totals
