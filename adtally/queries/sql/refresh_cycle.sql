-- Both rollups after a full refresh.
SELECT 'day' AS grain, campaign_id, event_date::TIMESTAMP AS bucket_start,
    impressions, clicks, total_spend AS spend
FROM ${daily_upsert}
UNION ALL
SELECT 'hour', * FROM ${hourly_upsert}
