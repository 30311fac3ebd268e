-- Events with their UTC day and hour.
SELECT *, event_time::DATE AS event_date, date_trunc('hour', event_time) AS event_hour
FROM ${events_scan}
