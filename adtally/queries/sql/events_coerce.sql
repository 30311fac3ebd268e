-- Each payload's id, time and price in the log's types.
WITH sent AS (SELECT * FROM event_payloads)
SELECT payload_id, typed_id AS event_id, typed_time AS event_time, typed_time::DATE AS event_date,
    typed_price AS bid_price,
    concat_ws(
        ',',
        CASE WHEN p.bid_price IS NOT NULL AND typed_price IS NULL THEN 'bid_price' END,
        CASE WHEN p.event_id IS NOT NULL AND typed_id IS NULL THEN 'event_id' END,
        CASE WHEN p.event_time IS NOT NULL AND typed_time IS NULL THEN 'event_time' END
    ) AS malformed
FROM ${typed_fields} p
