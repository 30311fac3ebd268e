-- The devices with more than a thousandth of all events.
SELECT device_id, count(*) AS estimated_events, (SELECT count(*) FROM ad_events) AS total_events
FROM ad_events
GROUP BY device_id
HAVING 1000 * count(*) > (SELECT count(*) FROM ad_events)
