-- The payloads that meet every rule.
WITH sent AS (
    SELECT *, concat_ws('/', 'feed', 0, payload_id, epoch_us(received_at)) AS origin
    FROM event_payloads
)
SELECT * FROM ${valid_submissions}
