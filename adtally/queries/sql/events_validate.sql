-- Every fault of every payload.
WITH sent AS (SELECT * FROM event_payloads)
SELECT payload_id, fault.key AS field, fault.value AS problem
FROM (SELECT payload_id, unnest(faults) AS fault FROM ${field_faults})
