-- The events that the topic adds to the log, without their time of storing.
SELECT kafka_partition, kafka_offset, supplied_id, event_id,
    event_time, event_type, campaign_id, advertiser_id, publisher_id, content_type,
    device_id, device_type, bid_price, geo_region
FROM ${valid_messages} ANTI JOIN ad_events USING (event_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY published_at, kafka_partition, kafka_offset
)
