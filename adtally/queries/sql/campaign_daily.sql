-- The daily rollup. Quotients are rounded in integers, because DuckDB divides decimals as doubles.
WITH days AS (
    SELECT campaign_id, event_date,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend,
        count(*) AS events,
        count(DISTINCT device_id) AS unique_devices,
        count(*) FILTER (event_type = 'impression' AND content_type = 'ctv') AS ctv_impressions
    FROM ${dated_events}
    GROUP BY ALL
)
SELECT campaign_id, event_date, impressions, clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctr,
    spend AS total_spend,
    (sign(spend) * (((abs(spend) * 20000)::BIGINT + events) // (2 * events)) * 0.0001)
        ::DECIMAL(10, 4) AS avg_bid_price,
    unique_devices, ctv_impressions
FROM days
