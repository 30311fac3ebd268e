-- The rows of the warehouse's four reporting tables.
WITH once AS (SELECT DISTINCT * FROM warehouse_events)
SELECT 'campaign_metrics' AS table_name, campaign_id AS owner_id, '' AS publisher_id,
    event_date::TIMESTAMP AS bucket_start, impressions, clicks, total_spend AS spend
FROM ${campaign_daily with once as ad_events}
UNION ALL
SELECT 'hourly_stats', campaign_id, '', event_hour, impressions, clicks, spend
FROM ${campaign_hourly with once as ad_events}
UNION ALL
SELECT 'publisher_metrics', campaign_id, publisher_id, event_date, impressions, clicks, spend
FROM ${publisher_daily with once as ad_events}
UNION ALL
SELECT 'advertiser_summary', advertiser_id, '', event_date,
    total_impressions, total_clicks, total_spend
FROM ${advertiser_daily with once as ad_events}
