-- Campaign reports after the payloads were loaded and both rollups refreshed.
WITH full_log AS ${log_with_payloads},
daily AS ${daily_upsert with full_log as ad_events},
hourly AS ${hourly_upsert with full_log as ad_events}
SELECT * FROM ${campaign_overview}
