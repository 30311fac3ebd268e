-- Each event's label and one-hot slots.
WITH ranked AS (
    SELECT *,
        dense_rank() OVER (ORDER BY content_type) AS content_rank,
        dense_rank() OVER (ORDER BY device_type) AS device_rank,
        dense_rank() OVER (ORDER BY geo_region) AS region_rank
    FROM ${events_scan}
), sized AS (
    SELECT *, max(content_rank) OVER () AS contents, max(device_rank) OVER () AS devices,
        max(region_rank) OVER () AS regions
    FROM ranked
)
SELECT event_id, (event_type = 'click')::INT AS label,
    (content_rank - 1)::INT AS content_slot,
    (contents + device_rank - 1)::INT AS device_slot,
    (contents + devices + region_rank - 1)::INT AS region_slot,
    bid_price::DOUBLE AS bid_price, hour(event_time)::INT AS hour_of_day,
    (contents + devices + regions + 2)::INT AS feature_count
FROM sized
