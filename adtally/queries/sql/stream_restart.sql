-- The three tables of an uninterrupted run of the payloads into an empty log.
WITH no_events AS (SELECT * FROM ad_events WHERE false),
full_log AS ${log_with_payloads with no_events as ad_events}
SELECT campaign_id, event_date,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    sum(bid_price)::DECIMAL(20, 4) AS total_spend,
    count(DISTINCT device_id) AS unique_devices,
    count(*) AS logged_events,
    impressions AS hourly_impressions,
    total_spend AS hourly_spend
FROM ${dated_events with full_log as ad_events}
GROUP BY campaign_id, event_date
