-- The rows of a relation named bodies whose body is a JSON object with rightly typed members.
WITH objects AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS object FROM bodies)
SELECT * EXCLUDE object,
    object ->> 'event_id' AS event_id,
    object ->> 'event_time' AS event_time,
    object ->> 'event_type' AS event_type,
    object ->> 'campaign_id' AS campaign_id,
    object ->> 'advertiser_id' AS advertiser_id,
    object ->> 'publisher_id' AS publisher_id,
    object ->> 'content_type' AS content_type,
    object ->> 'device_id' AS device_id,
    object ->> 'device_type' AS device_type,
    object ->> 'geo_region' AS geo_region,
    TRY_CAST(object ->> 'bid_price' AS DOUBLE) AS bid_price
FROM objects
WHERE json_type(object) = 'OBJECT'
    AND json_type(object, 'bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND list_has_all(['VARCHAR', 'NULL'], json_type(object, [
        'event_id', 'event_time', 'event_type', 'campaign_id', 'advertiser_id', 'publisher_id',
        'content_type', 'device_id', 'device_type', 'geo_region'
    ]))
