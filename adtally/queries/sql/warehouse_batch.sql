-- The events that arrived after the warehouse's newest.
SELECT * FROM ad_events
WHERE coalesce(created_at > (SELECT max(created_at) FROM warehouse_events), true)
