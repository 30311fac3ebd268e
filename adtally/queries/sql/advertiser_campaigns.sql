-- Each advertiser's campaigns beside its own totals.
WITH totals AS (
    SELECT advertiser_id, campaign_id, count(DISTINCT campaign_id) AS campaigns,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM ad_events
    GROUP BY advertiser_id, ROLLUP (campaign_id)
), rated AS (
    SELECT *, round(spend, 2)::DECIMAL(20, 2) AS total_spend,
        ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
            AS ctr
    FROM totals
)
SELECT advertiser_id, c.campaign_id, c.impressions, c.clicks, c.ctr, c.total_spend,
    a.campaigns AS advertiser_campaigns, a.impressions AS advertiser_impressions,
    a.clicks AS advertiser_clicks, a.ctr AS advertiser_ctr, a.total_spend AS advertiser_spend
FROM rated c JOIN rated a USING (advertiser_id)
WHERE c.campaign_id IS NOT NULL AND a.campaign_id IS NULL
