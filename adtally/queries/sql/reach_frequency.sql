-- Devices and their cost by number of impressions.
WITH viewers AS (
    SELECT campaign_id, count(*) AS frequency, sum(bid_price) AS spend
    FROM ad_events
    WHERE event_type = 'impression'
    GROUP BY campaign_id, device_id
)
SELECT campaign_id, frequency, count(*) AS devices,
    (sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY frequency DESC))::BIGINT
        AS devices_at_least,
    sum(spend)::DECIMAL(20, 4) AS impression_spend
FROM viewers
GROUP BY campaign_id, frequency
