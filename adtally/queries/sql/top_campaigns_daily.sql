-- Each day's ten highest-spending campaigns.
WITH days AS (
    SELECT campaign_id, event_date, total_spend AS spend,
        (total_spend * 10000)::HUGEINT AS part,
        (sum(total_spend) OVER (PARTITION BY event_date) * 10000)::HUGEINT AS whole,
        row_number() OVER (PARTITION BY event_date ORDER BY total_spend DESC, campaign_id)
            AS position
    FROM ${campaign_daily}
)
SELECT d.event_date, d.position, d.campaign_id, d.spend,
    (sign(d.part) * sign(d.whole)
        * ((20000 * abs(d.part) + abs(d.whole)) // nullif(2 * abs(d.whole), 0))::BIGINT
        * 0.0001)::DECIMAL(20, 4) AS spend_share,
    (d.spend - coalesce(y.spend, 0))::DECIMAL(20, 4) AS spend_change
FROM days d LEFT JOIN days y ON y.campaign_id = d.campaign_id AND y.event_date = d.event_date - 1
WHERE d.position <= 10
