-- What the log holds per campaign and day once the payloads are in it.
WITH full_log AS ${log_with_payloads}
SELECT campaign_id, event_date, count(*) AS stored_events,
    count(*) FILTER (event_id NOT IN (SELECT event_id FROM ad_events)) AS appended_events,
    count(DISTINCT event_id) AS distinct_ids,
    sum(bid_price)::DECIMAL(20, 4) AS spend
FROM ${dated_events with full_log as ad_events}
GROUP BY campaign_id, event_date
