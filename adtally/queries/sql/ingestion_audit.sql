-- Ingestion log rows that the event log does not bear out.
WITH claims AS (SELECT * FROM consumer_log WHERE status IN ('success', 'manual'))
SELECT log_id, 'no_event_id' AS finding, event_id, status FROM claims WHERE event_id IS NULL
UNION ALL
SELECT log_id, 'unknown_event', event_id, status
FROM consumer_log ANTI JOIN ad_events USING (event_id)
WHERE event_id IS NOT NULL
UNION ALL
SELECT log_id, 'claimed_again', event_id, status
FROM claims
WHERE event_id IS NOT NULL
QUALIFY log_id > min(log_id) OVER (PARTITION BY event_id)
