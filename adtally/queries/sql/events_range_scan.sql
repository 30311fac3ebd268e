-- One campaign's events in a half-open time range.
SELECT *
FROM ${events_scan}
WHERE campaign_id = 'cmp-0000001'
    AND event_time >= TIMESTAMP '2025-10-30 18:00:00'
    AND event_time < TIMESTAMP '2025-11-04 00:00:00'
