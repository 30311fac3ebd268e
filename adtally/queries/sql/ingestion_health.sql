-- Hourly throughput, failure rate and leading error per topic partition.
WITH entries AS (
    SELECT coalesce(kafka_partition, -1) AS kafka_partition,
        date_trunc('hour', timezone('UTC', processed_at)) AS processed_hour, status, error_message
    FROM consumer_log
), hours AS (
    SELECT kafka_partition, processed_hour, count(*) AS log_rows,
        count(*) FILTER (status = 'success') AS success_rows,
        count(*) FILTER (status = 'skipped') AS skipped_rows,
        count(*) FILTER (status = 'failed') AS failed_rows,
        count(*) FILTER (status = 'manual') AS manual_rows
    FROM entries
    GROUP BY ALL
), errors AS (
    SELECT kafka_partition, processed_hour, error_message
    FROM entries
    WHERE status = 'failed' AND error_message IS NOT NULL
    GROUP BY kafka_partition, processed_hour, error_message
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kafka_partition, processed_hour ORDER BY count(*) DESC, error_message
    )
)
SELECT hours.*,
    ((20000 * failed_rows + log_rows) // nullif(2 * log_rows, 0) * 0.0001)::DECIMAL(20, 4)
        AS failure_rate,
    error_message AS top_error
FROM hours LEFT JOIN errors USING (kafka_partition, processed_hour)
