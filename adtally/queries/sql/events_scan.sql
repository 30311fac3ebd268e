-- The event log, with its instants as UTC clock times.
SELECT * REPLACE (
    timezone('UTC', event_time) AS event_time, timezone('UTC', created_at) AS created_at
)
FROM ad_events
