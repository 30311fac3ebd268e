-- Payloads stored under several ids.
SELECT first(event_id ORDER BY created_at, event_id) AS first_event_id,
    campaign_id, event_type, event_time, count(*) AS copies,
    (sum(bid_price) - bid_price)::DECIMAL(20, 4) AS extra_spend
FROM ${events_scan}
GROUP BY event_time, event_type, campaign_id, advertiser_id, publisher_id, content_type,
    device_id, device_type, bid_price, geo_region
HAVING count(*) > 1
