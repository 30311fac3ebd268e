-- The publisher rollup of the log with the topic's events in it.
WITH full_log AS (
    SELECT * FROM ad_events
    UNION ALL BY NAME
    SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM ${stored_messages}
)
SELECT * FROM ${publisher_daily with full_log as ad_events}
