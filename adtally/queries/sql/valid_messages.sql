-- The topic messages that meet every rule, each position once.
WITH bodies AS (
    SELECT DISTINCT kafka_partition, kafka_offset, published_at, message_value AS body,
        concat_ws('/', 'topic', kafka_partition, kafka_offset, epoch_us(published_at)) AS origin
    FROM topic_messages
), sent AS ${json_payloads}
SELECT * FROM ${valid_submissions}
