-- A relation named sent, with its id, time and price also in the log's types.
SELECT *,
    CASE WHEN regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        THEN lower(event_id)
    END AS typed_id,
    CASE WHEN NOT starts_with(event_time, '0000') AND regexp_full_match(
            event_time,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-](0\d|1[0-5]):[0-5]\d)?'
        )
        THEN timezone('UTC', TRY_CAST(
            event_time || if(regexp_matches(event_time, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
            AS TIMESTAMPTZ
        ))
    END AS typed_time,
    TRY_CAST(
        round(TRY_CAST(if(abs(bid_price) < 1e-9, '0', bid_price::VARCHAR) AS DECIMAL(38, 28)), 4)
        AS DECIMAL(10, 4)
    ) AS typed_price
FROM sent
