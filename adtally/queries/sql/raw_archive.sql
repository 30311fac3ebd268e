-- What each day folder of a complete archive holds.
SELECT year(event_time)::INT AS archive_year, month(event_time)::INT AS archive_month,
    day(event_time)::INT AS archive_day, count(*) AS archived_events,
    count(DISTINCT event_id) AS distinct_ids, sum(bid_price)::DECIMAL(20, 4) AS spend,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM ${events_scan}
GROUP BY ALL
