-- Where a stopped consumer resumes in each partition, and what it finds.
WITH starts AS (
    SELECT kafka_partition, max(kafka_offset) AS resume_after
    FROM (SELECT DISTINCT kafka_partition FROM topic_messages)
    LEFT JOIN consumer_log USING (kafka_partition)
    GROUP BY kafka_partition
), backlog AS (
    SELECT * FROM topic_messages JOIN starts USING (kafka_partition)
    WHERE resume_after IS NULL OR kafka_offset > resume_after
)
SELECT kafka_partition, resume_after, count(status) AS consumed,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(max(kafka_offset), resume_after) AS committed_offset
FROM starts LEFT JOIN ${message_fates with backlog as topic_messages} USING (kafka_partition)
GROUP BY kafka_partition, resume_after
