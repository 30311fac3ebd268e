-- The detail report of every campaign in a relation named daily.
WITH totals AS (
    SELECT campaign_id, min(event_date) AS start_date, max(event_date) AS end_date,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(total_spend) AS spend, sum(avg_bid_price) AS means, count(*) AS days,
        sum(unique_devices)::BIGINT AS total_device_days,
        sum(ctv_impressions)::BIGINT AS ctv_impressions
    FROM daily
    GROUP BY campaign_id
)
SELECT campaign_id, start_date, end_date, impressions, clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctr,
    round(spend, 2)::DECIMAL(20, 2) AS total_spend,
    (sign(means) * (((abs(means) * 20000)::BIGINT + days) // (2 * days)) * 0.0001)
        ::DECIMAL(10, 4) AS avg_daily_bid_price,
    total_device_days, ctv_impressions
FROM totals
