-- The id and the time of storing that each valid payload gets.
SELECT payload_id, v.supplied_id, v.event_id,
    CASE WHEN v.event_id IS NOT NULL THEN TIMESTAMP '2025-11-15' END AS created_at
FROM event_payloads LEFT JOIN ${valid_payloads} v USING (payload_id)
