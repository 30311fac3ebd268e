-- The warehouse's rows per day, before and after a load.
WITH afterwards AS (
    SELECT *, false AS loaded FROM warehouse_events
    UNION ALL
    SELECT *, true FROM ${warehouse_batch} ANTI JOIN warehouse_events USING (event_id)
)
SELECT event_date, count(*) FILTER (NOT loaded) AS rows_before,
    count(*) FILTER (loaded) AS loaded_events,
    coalesce(sum(bid_price) FILTER (loaded), 0)::DECIMAL(20, 4) AS loaded_spend,
    count(DISTINCT event_id) AS distinct_events
FROM ${dated_events with afterwards as ad_events}
GROUP BY event_date
