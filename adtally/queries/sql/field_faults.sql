-- A relation named sent, typed, with the list of its faulty fields.
SELECT *,
    list_filter(map_entries(MAP {
        'event_id': CASE WHEN event_id IS NOT NULL AND typed_id IS NULL THEN 'malformed' END,
        'event_time': CASE WHEN event_time IS NULL THEN 'missing'
            WHEN typed_time IS NULL THEN 'malformed' END,
        'event_type': CASE WHEN event_type IS NULL THEN 'missing'
            WHEN event_type NOT IN ('impression', 'click', 'bid') THEN 'not_allowed' END,
        'campaign_id': CASE WHEN campaign_id IS NULL THEN 'missing'
            WHEN length(campaign_id) > 50 THEN 'too_long' END,
        'advertiser_id': CASE WHEN advertiser_id IS NULL THEN 'missing'
            WHEN length(advertiser_id) > 50 THEN 'too_long' END,
        'publisher_id': CASE WHEN publisher_id IS NULL THEN 'missing'
            WHEN length(publisher_id) > 50 THEN 'too_long' END,
        'content_type': CASE WHEN content_type IS NULL THEN 'missing'
            WHEN content_type NOT IN ('ctv', 'mobile', 'desktop') THEN 'not_allowed' END,
        'device_id': CASE WHEN device_id IS NULL THEN 'missing'
            WHEN length(device_id) > 100 THEN 'too_long' END,
        'device_type': CASE WHEN device_type IS NULL THEN 'missing'
            WHEN length(device_type) > 50 THEN 'too_long' END,
        'bid_price': CASE WHEN bid_price IS NULL THEN 'missing'
            WHEN typed_price IS NULL THEN 'malformed' END,
        'geo_region': CASE WHEN geo_region IS NULL THEN 'missing'
            WHEN length(geo_region) > 50 THEN 'too_long' END
    }), lambda verdict: verdict.value IS NOT NULL) AS faults
FROM ${typed_fields}
