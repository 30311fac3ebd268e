-- The fate of each retained message inside a gap of the ingestion log, and the runs that are lost.
WITH missed AS (
    SELECT m.* FROM retained_messages m JOIN ${offset_gaps} USING (kafka_partition)
    WHERE kafka_offset BETWEEN first_missing AND last_missing
), completed AS (
    SELECT kafka_partition, kafka_offset FROM consumer_log
    UNION
    SELECT kafka_partition, kafka_offset FROM missed
)
SELECT kafka_partition, kafka_offset AS first_offset, kafka_offset AS last_offset,
    status, f.supplied_id, f.event_id, event_time, campaign_id, bid_price
FROM ${message_fates with missed as topic_messages} f
LEFT JOIN ${stored_messages with missed as topic_messages} USING (kafka_partition, kafka_offset)
UNION ALL
SELECT kafka_partition, first_missing, last_missing, 'lost', NULL, NULL, NULL, NULL, NULL
FROM ${offset_gaps with completed as consumer_log}
