-- The stored days and hours in the order of their JSON documents.
SELECT campaign_id, 'daily' AS section,
    row_number() OVER (PARTITION BY campaign_id ORDER BY event_date) AS position,
    event_date::TIMESTAMP AS bucket_start, impressions, clicks, total_spend AS spend, updated_at
FROM ${rollup_scan}
UNION ALL
SELECT campaign_id, 'hourly', position, event_hour, impressions, clicks, spend, NULL
FROM ${hourly_series}
