-- What each day of the log holds.
SELECT event_date, count(*) AS stored_events, count(DISTINCT event_id) AS distinct_ids,
    sum(bid_price)::DECIMAL(20, 4) AS spend, count(DISTINCT created_at::DATE) AS arrival_days,
    max(created_at) AS last_arrival
FROM ${dated_events}
GROUP BY event_date
