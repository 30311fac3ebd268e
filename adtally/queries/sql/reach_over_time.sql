-- New, seven-day and cumulative devices, counted afresh for each day.
WITH sightings AS (SELECT DISTINCT campaign_id, event_date AS seen, device_id FROM ${dated_events}),
days AS (SELECT DISTINCT campaign_id, seen AS event_date FROM sightings)
SELECT campaign_id, event_date,
    count(*) FILTER (seen = event_date) AS unique_devices,
    count(DISTINCT device_id) - count(DISTINCT device_id) FILTER (seen < event_date) AS new_devices,
    count(DISTINCT device_id) FILTER (seen > event_date - 7) AS devices_7d,
    count(DISTINCT device_id) AS devices_to_date
FROM days JOIN sightings USING (campaign_id)
WHERE seen <= event_date
GROUP BY campaign_id, event_date
