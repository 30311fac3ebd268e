-- Runs of offsets that the ingestion log skips.
WITH steps AS (
    SELECT kafka_partition, kafka_offset,
        lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS next_offset
    FROM consumer_log
    WHERE kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
)
SELECT kafka_partition, kafka_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
    next_offset - kafka_offset - 1 AS missing_messages
FROM steps
WHERE next_offset - kafka_offset > 1
