-- The daily rollup of events moved to the New York clock.
WITH local_events AS (
    SELECT * REPLACE (timezone('UTC', timezone('America/New_York', event_time)) AS event_time)
    FROM ad_events
)
SELECT * FROM ${campaign_daily with local_events as ad_events}
