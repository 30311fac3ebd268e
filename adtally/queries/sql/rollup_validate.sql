-- Computed rollup rows that do not fit a reporting database's columns.
WITH verdicts AS (
    SELECT 'day' AS grain, campaign_id, event_date::TIMESTAMP AS bucket_start,
        ctr IS NULL AS ctr_null,
        ctr >= 10000 AS ctr_range,
        abs(total_spend) >= 100000000 AS spend_range,
        greatest(impressions, clicks, unique_devices) > 2147483647 AS count_range
    FROM ${campaign_daily}
    UNION ALL
    SELECT 'hour', campaign_id, event_hour, false, false,
        abs(spend) >= 100000000, greatest(impressions, clicks) > 2147483647
    FROM ${campaign_hourly}
)
SELECT grain, campaign_id, bucket_start, broken_rule
FROM verdicts UNPIVOT (broken FOR broken_rule IN (ctr_null, ctr_range, spend_range, count_range))
WHERE broken
