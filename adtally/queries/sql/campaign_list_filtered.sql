-- Campaign totals of connected-TV content over ten days.
WITH chosen AS (
    SELECT * FROM ${dated_events}
    WHERE content_type = 'ctv' AND event_date BETWEEN DATE '2025-10-27' AND DATE '2025-11-05'
)
SELECT * FROM ${campaign_totals with chosen as ad_events}
