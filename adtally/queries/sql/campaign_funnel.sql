-- Bids, impressions and clicks per campaign, with the cost of the impressions.
WITH bought AS (
    SELECT campaign_id, count(*) FILTER (event_type = 'bid') AS bids,
        (10000 * sum(if(event_type = 'impression', bid_price, 0)))::HUGEINT AS paid
    FROM ad_events
    GROUP BY ALL
)
SELECT campaign_id, bids, total_impressions AS impressions, total_clicks AS clicks,
    ((20000 * impressions + bids) // nullif(2 * bids, 0) * 0.0001)::DECIMAL(20, 4)
        AS impressions_per_bid,
    overall_ctr AS ctr,
    total_spend,
    round(paid * 0.0000001, 2)::DECIMAL(20, 2) AS media_cost,
    (sign(paid) * ((2 * abs(paid) + impressions) // nullif(2 * impressions, 0))
        * 0.0001)::DECIMAL(20, 4) AS cost_per_thousand,
    (sign(paid) * ((2 * abs(paid) + 1000 * clicks) // nullif(2000 * clicks, 0))
        * 0.0001)::DECIMAL(20, 4) AS cost_per_click
FROM ${campaign_totals} JOIN bought USING (campaign_id)
