-- The hourly impressions of the three largest campaigns.
WITH ranked AS (
    SELECT campaign_id, row_number() OVER (ORDER BY total_impressions DESC, campaign_id) AS place
    FROM ${campaign_totals}
    QUALIFY place <= 3
)
SELECT event_hour,
    (SELECT campaign_id FROM ranked WHERE place = 1) AS campaign_1,
    max(impressions) FILTER (place = 1) AS impressions_1,
    (SELECT campaign_id FROM ranked WHERE place = 2) AS campaign_2,
    max(impressions) FILTER (place = 2) AS impressions_2,
    (SELECT campaign_id FROM ranked WHERE place = 3) AS campaign_3,
    max(impressions) FILTER (place = 3) AS impressions_3
FROM ${campaign_hourly} JOIN ranked USING (campaign_id)
GROUP BY event_hour
