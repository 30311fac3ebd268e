-- The events that the warehouse should have but lacks, by the hourly run that was to load them.
SELECT date_trunc('hour', created_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS run_at,
    count(*) AS recovered_events,
    sum(bid_price)::DECIMAL(20, 4) AS recovered_spend,
    min(event_date) AS oldest_date
FROM ${dated_events} ANTI JOIN warehouse_events USING (event_id)
WHERE created_at <= (SELECT timezone('UTC', max(created_at)) FROM warehouse_events)
GROUP BY ALL
