-- The valid rows of a relation named sent, typed, each with its own id or the version 5 UUID of
-- its origin.
WITH hashed AS (
    SELECT *, sha1(from_hex('6ab812a3b48856a487551e96d8cba7f3') || encode(origin)) AS digest
    FROM ${field_faults}
    WHERE len(faults) = 0
)
SELECT * EXCLUDE (typed_id, typed_time, typed_price, faults, digest) REPLACE (
        coalesce(typed_id, concat_ws(
            '-', digest[1:8], digest[9:12], '5' || digest[14:16],
            '89ab'[('0x' || digest[17])::INT % 4 + 1] || digest[18:20], digest[21:32]
        )) AS event_id,
        typed_time AS event_time,
        typed_price AS bid_price
    ),
    typed_id AS supplied_id
FROM hashed
