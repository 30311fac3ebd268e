-- How late each publisher's events arrive.
WITH lags AS (
    SELECT *, epoch_us(created_at) - epoch_us(event_time) AS lag,
        created_at::DATE > event_date AS a_day_late
    FROM ${dated_events}
)
SELECT publisher_id, count(*) AS total_events, count(*) FILTER (lag < 0) AS early_events,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_us,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_us,
    max(lag) AS max_lag_us,
    count(*) FILTER (a_day_late) AS late_day_events,
    coalesce(sum(bid_price) FILTER (a_day_late), 0)::DECIMAL(20, 4) AS late_day_spend
FROM lags
GROUP BY publisher_id
