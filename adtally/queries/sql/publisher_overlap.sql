-- Shared devices of every two publishers, by brute force.
WITH members AS (
    SELECT publisher_id, device_id, count(*) OVER (PARTITION BY publisher_id) AS devices
    FROM ad_events
    WHERE event_type = 'impression'
    GROUP BY publisher_id, device_id
), pairs AS (
    SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b,
        a.devices AS devices_a, b.devices AS devices_b, count(*) AS shared_devices,
        a.devices + b.devices - count(*) AS either
    FROM members a JOIN members b ON a.device_id = b.device_id AND a.publisher_id < b.publisher_id
    GROUP BY a.publisher_id, b.publisher_id, a.devices, b.devices
)
SELECT * EXCLUDE either,
    ((20000 * shared_devices + either) // nullif(2 * either, 0) * 0.0001)::DECIMAL(20, 4)
        AS overlap
FROM pairs
