-- The campaigns that have events.
SELECT DISTINCT campaign_id FROM ad_events ORDER BY campaign_id
