-- The five headline figures with their labels.
WITH figures AS (
    SELECT *, (ctr * 100)::DECIMAL(20, 2) AS ctr_pct,
        if(impressions = 0, '0', printf('%.1f', ctv_impressions / impressions * 100)) AS ctv_text
    FROM ${campaign_detail}
)
SELECT campaign_id, impressions, clicks, ctr_pct, total_spend, ctv_text::DOUBLE AS ctv_pct,
    format('{:,}', impressions) AS impressions_label,
    format('{:,}', clicks) AS clicks_label,
    ctr_pct || '%' AS ctr_label,
    '$' || if(total_spend < 0, '-', '') || format('{:,}', trunc(abs(total_spend))::BIGINT)
        || right(total_spend::VARCHAR, 3) AS spend_label,
    ctv_text || '%' AS ctv_label
FROM figures
