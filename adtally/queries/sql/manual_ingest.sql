-- Whether each manual request is inserted or rejected.
WITH bodies AS (
    SELECT request_id, concat_ws('/', 'manual', 0, request_id, epoch_us(received_at)) AS origin,
        json_merge_patch(if(json_valid(body), body, '{}'), '{"event_id": null}')::VARCHAR AS body
    FROM manual_requests
), sent AS ${json_payloads}
SELECT request_id,
    if(event_id IS NULL, 'rejected', 'inserted') AS status,
    if(event_id IS NULL, NULL, 'manual') AS log_status,
    event_id, event_time, event_type, campaign_id, bid_price
FROM manual_requests LEFT JOIN ${valid_submissions} USING (request_id)
