-- The daily advertiser summary.
WITH days AS (
    SELECT advertiser_id, event_date, count(DISTINCT campaign_id) AS total_campaigns,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM ${dated_events}
    GROUP BY ALL
)
SELECT advertiser_id, event_date, total_campaigns,
    impressions AS total_impressions, clicks AS total_clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS overall_ctr,
    spend AS total_spend
FROM days
