-- The page of the campaign list that each list request asks for.
WITH lists AS (
    SELECT request_id, page_limit, coalesce(page_offset, 0)::BIGINT AS skipped, e.campaign_id,
        count(*) FILTER (event_type = 'impression') AS impressions,
        count(*) FILTER (event_type = 'click') AS clicks,
        sum(bid_price)::DECIMAL(20, 4) AS spend
    FROM report_requests r
    JOIN ${dated_events} e
        ON e.content_type = coalesce(r.content_type, e.content_type)
        AND event_date BETWEEN coalesce(start_date, event_date) AND coalesce(end_date, event_date)
    WHERE report = 'list'
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY campaign_id) AS position,
    campaign_id, impressions AS total_impressions, clicks AS total_clicks,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(20, 4)
        AS overall_ctr,
    round(spend, 2)::DECIMAL(20, 2) AS total_spend
FROM lists
WHERE skipped >= 0
QUALIFY position > skipped AND (page_limit IS NULL OR position <= skipped + page_limit)
