-- Five greedy steps of maximum coverage per advertiser.
WITH RECURSIVE devices AS (
    SELECT advertiser_id, list(DISTINCT publisher_id) AS publishers
    FROM ad_events
    WHERE event_type = 'impression'
    GROUP BY advertiser_id, device_id
), plans AS (
    SELECT advertiser_id, []::VARCHAR[] AS chosen, 0::BIGINT AS added_devices,
        0::BIGINT AS covered_devices, count(*) AS total_devices
    FROM devices
    GROUP BY advertiser_id
    UNION ALL
    SELECT advertiser_id, list_append(chosen, candidate), count(*), covered_devices + count(*),
        total_devices
    FROM (
        SELECT plans.*, unnest(publishers) AS candidate
        FROM plans JOIN devices USING (advertiser_id)
        WHERE len(chosen) < 5 AND NOT list_has_any(publishers, chosen)
    )
    GROUP BY advertiser_id, chosen, candidate, covered_devices, total_devices
    QUALIFY 1 = row_number() OVER (PARTITION BY advertiser_id ORDER BY count(*) DESC, candidate)
)
SELECT advertiser_id, len(chosen)::INT AS step, chosen[-1] AS publisher_id,
    added_devices, covered_devices, total_devices
FROM plans
WHERE len(chosen) > 0
