-- Each campaign's stored hours, oldest first.
SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY event_hour) AS position
FROM ${stored_hours}
