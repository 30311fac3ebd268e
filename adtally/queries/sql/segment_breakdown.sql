-- The cube of the click model's categories and the hour.
WITH segments AS (
    SELECT grouping(content_type, device_type, geo_region, hour_of_day)::INT AS summed_over,
        content_type, device_type, geo_region, hour_of_day,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend,
        count(DISTINCT device_id) AS unique_devices
    FROM (SELECT *, hour(event_time)::INT AS hour_of_day FROM ${events_scan})
    GROUP BY CUBE (content_type, device_type, geo_region, hour_of_day)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (spend, unique_devices),
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctr,
    spend, unique_devices
FROM segments
