-- The daily rollup per campaign and publisher.
WITH days AS (
    SELECT campaign_id, publisher_id, event_date,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM ${dated_events}
    GROUP BY ALL
)
SELECT campaign_id, publisher_id, event_date, impressions, clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctr,
    spend
FROM days
