-- The advertiser summary after a warehouse run, with the archived events.
WITH batch AS ${warehouse_batch},
afterwards AS (
    SELECT DISTINCT * FROM warehouse_events
    UNION ALL
    SELECT * FROM batch ANTI JOIN warehouse_events USING (event_id)
), archived AS (
    SELECT advertiser_id, event_date, count(*) AS events
    FROM ${dated_events with batch as ad_events}
    GROUP BY ALL
)
SELECT summary.*, coalesce(events, 0) AS archived_events
FROM ${advertiser_daily with afterwards as ad_events} summary
LEFT JOIN archived USING (advertiser_id, event_date)
