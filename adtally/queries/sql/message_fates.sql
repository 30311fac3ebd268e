-- The ingestion log of the topic, without its ids, times and error texts.
SELECT kafka_partition, kafka_offset, v.supplied_id, v.event_id,
    CASE
        WHEN v.event_id IS NULL THEN 'failed' WHEN s.event_id IS NULL THEN 'skipped' ELSE 'success'
    END AS status
FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM topic_messages)
LEFT JOIN ${valid_messages} v USING (kafka_partition, kafka_offset)
LEFT JOIN ${stored_messages} s USING (kafka_partition, kafka_offset)
