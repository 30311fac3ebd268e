-- Whether each valid payload with its own id may enter the log.
WITH claims AS (
    SELECT payload_id, event_id,
        event_id IN (SELECT event_id FROM ad_events) AS is_stored,
        min(payload_id) OVER (PARTITION BY event_id) AS earliest
    FROM ${valid_payloads}
    WHERE supplied_id IS NOT NULL
)
SELECT payload_id, event_id,
    CASE
        WHEN is_stored THEN 'already_stored' WHEN payload_id = earliest THEN 'new' ELSE 'repeat'
    END AS outcome,
    CASE WHEN NOT is_stored THEN earliest END AS kept_payload_id
FROM claims
