-- The event log once the payloads are in it.
SELECT * FROM ad_events
UNION ALL
SELECT * EXCLUDE (payload_id, supplied_id) REPLACE (
    timezone('UTC', event_time) AS event_time, timezone('UTC', created_at) AS created_at
)
FROM ${events_append}
