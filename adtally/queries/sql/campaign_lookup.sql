-- The answer to each detail request.
WITH daily AS ${rollup_scan}
SELECT request_id,
    d.campaign_id IS NOT NULL AS detail_found,
    EXISTS (SELECT 1 FROM prior_hourly h WHERE h.campaign_id = r.campaign_id) AS hourly_found,
    r.campaign_id, d.* EXCLUDE campaign_id
FROM report_requests r LEFT JOIN ${lifetime_report} d ON d.campaign_id = r.campaign_id
WHERE report = 'detail'
