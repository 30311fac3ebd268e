-- Each campaign's publishers, ranked three ways.
WITH totals AS (
    SELECT campaign_id, publisher_id,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM ad_events
    GROUP BY ALL
)
SELECT campaign_id, publisher_id, impressions, clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS ctr,
    spend,
    row_number() OVER (PARTITION BY campaign_id ORDER BY spend DESC NULLS LAST, publisher_id)
        AS position_by_spend,
    row_number() OVER (PARTITION BY campaign_id ORDER BY impressions DESC NULLS LAST, publisher_id)
        AS position_by_impressions,
    row_number() OVER (PARTITION BY campaign_id ORDER BY ctr DESC NULLS LAST, publisher_id)
        AS position_by_ctr
FROM totals
