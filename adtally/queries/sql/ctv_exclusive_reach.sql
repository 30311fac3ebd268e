-- Devices reached only on connected TV, only elsewhere, or on both.
WITH totals AS (
    SELECT campaign_id, count(DISTINCT device_id) AS reached,
        count(DISTINCT device_id) FILTER (content_type = 'ctv') AS on_ctv,
        count(DISTINCT device_id) FILTER (content_type <> 'ctv') AS elsewhere
    FROM ad_events
    WHERE event_type = 'impression'
    GROUP BY campaign_id
)
SELECT campaign_id, reached - elsewhere AS ctv_only_devices, reached - on_ctv AS other_only_devices,
    on_ctv + elsewhere - reached AS both_devices,
    ((20000 * ctv_only_devices + reached) // nullif(2 * reached, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctv_only_share
FROM totals
