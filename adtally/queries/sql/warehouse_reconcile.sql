-- Events that the warehouse misses, repeats, has changed or has alone.
WITH logged AS (SELECT event_id, e AS logged_row FROM ad_events e),
loaded AS (SELECT event_id, w AS loaded_row, count(*) AS n FROM warehouse_events w GROUP BY ALL)
SELECT event_id,
    CASE
        WHEN n IS NULL AND logged_row.created_at <= (SELECT max(created_at) FROM warehouse_events)
            THEN 'missing'
        WHEN logged.event_id IS NULL THEN 'unknown'
        WHEN logged_row <> loaded_row THEN 'changed'
        WHEN n > 1 THEN 'repeated'
    END AS finding,
    coalesce(n, 0) AS copies,
    timezone('UTC', coalesce(logged_row.event_time, loaded_row.event_time))::DATE AS event_date
FROM logged FULL JOIN loaded USING (event_id)
WHERE finding IS NOT NULL
