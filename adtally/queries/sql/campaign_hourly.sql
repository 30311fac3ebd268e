-- The hourly rollup.
SELECT campaign_id, event_hour,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    sum(bid_price)::DECIMAL(20, 4) AS spend
FROM ${dated_events}
GROUP BY ALL
