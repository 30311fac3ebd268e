-- Buckets before the cut that later arrivals restate, before and after.
WITH arrivals AS (SELECT *, created_at < TIMESTAMP '2025-11-01' AS early FROM ${dated_events}),
bucketed AS (
    SELECT 'day' AS grain, event_date::TIMESTAMP AS bucket_start, * FROM arrivals
    UNION ALL
    SELECT 'hour', event_hour, * FROM arrivals
)
SELECT grain, campaign_id, bucket_start,
    (sum((event_type = 'impression')::INT) FILTER (early))::BIGINT AS impressions_before,
    (sum((event_type = 'click')::INT) FILTER (early))::BIGINT AS clicks_before,
    (sum(bid_price) FILTER (early))::DECIMAL(20, 4) AS spend_before,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    sum(bid_price)::DECIMAL(20, 4) AS spend
FROM bucketed
WHERE bucket_start < TIMESTAMP '2025-11-01'
GROUP BY grain, campaign_id, bucket_start
HAVING NOT bool_and(early)
