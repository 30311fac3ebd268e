-- Each click with the impression that last preceded it, by brute force.
SELECT c.event_id AS click_id, c.campaign_id, i.event_id AS impression_id,
    i.publisher_id AS impression_publisher_id,
    epoch_us(c.event_time) - epoch_us(i.event_time) AS delay_us
FROM (SELECT * FROM ad_events WHERE event_type = 'click') c
LEFT JOIN (SELECT * FROM ad_events WHERE event_type = 'impression') i
    ON i.campaign_id = c.campaign_id AND i.device_id = c.device_id AND i.event_time <= c.event_time
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY i.event_time DESC, i.event_id) = 1
