-- The detail report with active hours, from relations named daily and hourly.
SELECT *, (SELECT count(*) FROM hourly h WHERE h.campaign_id = d.campaign_id) AS active_hours
FROM ${lifetime_report} d
