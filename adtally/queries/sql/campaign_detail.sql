-- The detail report of every campaign.
WITH daily AS ${campaign_daily}
SELECT * FROM ${lifetime_report}
