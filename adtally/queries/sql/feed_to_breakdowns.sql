-- Lifetime figures of publishers and advertisers once the payloads are in the log.
WITH full_log AS ${log_with_payloads},
dated AS ${dated_events with full_log as ad_events},
owned AS (
    SELECT 'publisher' AS report, campaign_id AS owner_id, * FROM dated
    UNION ALL
    SELECT 'advertiser', advertiser_id, * REPLACE ('' AS publisher_id) FROM dated
)
SELECT report, owner_id, publisher_id,
    count(DISTINCT event_date) AS active_days,
    count(DISTINCT (campaign_id, event_date)) AS campaign_days,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4) AS ctr,
    sum(bid_price)::DECIMAL(20, 4) AS spend
FROM owned
GROUP BY report, owner_id, publisher_id
