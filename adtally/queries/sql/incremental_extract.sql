-- The events that arrived after the mark.
SELECT *, max(created_at) OVER () AS next_mark
FROM ${events_scan}
WHERE created_at > TIMESTAMP '2025-11-07'
