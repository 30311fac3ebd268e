-- The campaign totals of both rollups before and after each refresh, and of no state in between.
WITH early AS (FROM ad_events WHERE created_at <= TIMESTAMPTZ '2025-11-01 00:00:00Z'),
states(table_name, table_version, campaign_id, impressions, clicks, spend) AS (
    SELECT 'campaign_metrics', 1, campaign_id, impressions, clicks, total_spend FROM prior_daily
    UNION ALL
    SELECT 'hourly_stats', 1, campaign_id, impressions, clicks, spend FROM prior_hourly
    UNION ALL
    SELECT if(grain = 'day', 'campaign_metrics', 'hourly_stats'), 2,
        campaign_id, impressions, clicks, spend
    FROM ${refresh_cycle with early as ad_events}
    WHERE EXISTS (FROM early)
    UNION ALL
    SELECT if(grain = 'day', 'campaign_metrics', 'hourly_stats'), if(EXISTS (FROM early), 3, 2),
        campaign_id, impressions, clicks, spend
    FROM ${refresh_cycle}
    WHERE (SELECT count(*) FROM ad_events) > (SELECT count(*) FROM early)
)
SELECT table_name, table_version, campaign_id,
    sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    ((20000 * sum(clicks) + sum(impressions)) // nullif(2 * sum(impressions), 0)
        * 0.0001)::DECIMAL(20, 4) AS overall_ctr,
    round(sum(spend), 2)::DECIMAL(20, 2) AS total_spend,
    true AS in_every_answer
FROM states
GROUP BY ALL
