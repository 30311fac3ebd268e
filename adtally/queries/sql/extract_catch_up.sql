-- The log as the batches of an hourly schedule.
SELECT date_trunc('hour', created_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS run_at,
    lag(max(created_at)) OVER (ORDER BY max(created_at)) AS previous_mark,
    max(created_at) AS next_mark,
    count(*) AS batch_events,
    sum(bid_price)::DECIMAL(20, 4) AS spend,
    count(DISTINCT event_date) AS dates_touched,
    min(event_date) AS oldest_date,
    count(DISTINCT (campaign_id, event_date)) AS keys_touched
FROM ${dated_events}
GROUP BY run_at
