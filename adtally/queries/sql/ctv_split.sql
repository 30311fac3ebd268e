-- Impressions on connected TV and elsewhere.
WITH shown AS (SELECT * FROM ad_events WHERE event_type = 'impression')
SELECT campaign_id, 'CTV' AS segment, count(*) FILTER (content_type = 'ctv') AS impressions
FROM shown GROUP BY campaign_id
UNION ALL
SELECT campaign_id, 'Non-CTV', count(*) FILTER (content_type <> 'ctv')
FROM shown GROUP BY campaign_id
