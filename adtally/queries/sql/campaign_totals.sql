-- Lifetime totals per campaign, straight from events.
WITH totals AS (
    SELECT campaign_id,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM ad_events
    GROUP BY ALL
)
SELECT campaign_id, impressions AS total_impressions, clicks AS total_clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS overall_ctr,
    round(spend, 2)::DECIMAL(20, 2) AS total_spend
FROM totals
