-- Whether each message is unreadable, invalid or valid.
WITH messages AS (SELECT DISTINCT kafka_partition, kafka_offset, message_value FROM topic_messages)
SELECT kafka_partition, kafka_offset,
    CASE
        WHEN v.event_id IS NOT NULL THEN 'valid'
        WHEN json_type(if(json_valid(message_value), message_value, NULL)) = 'OBJECT' THEN 'invalid'
        ELSE 'unreadable'
    END AS outcome,
    supplied_id AS event_id,
    event_time, event_type, campaign_id, advertiser_id, publisher_id, content_type,
    device_id, device_type, bid_price, geo_region
FROM messages LEFT JOIN ${valid_messages} v USING (kafka_partition, kafka_offset)
