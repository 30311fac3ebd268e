-- The events that the payloads add to the log.
SELECT payload_id, supplied_id, event_id,
    event_time, event_type, campaign_id, advertiser_id, publisher_id, content_type,
    device_id, device_type, bid_price, geo_region, TIMESTAMP '2025-11-15' AS created_at
FROM ${valid_payloads} ANTI JOIN ad_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY payload_id) = 1
