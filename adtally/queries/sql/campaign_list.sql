-- Lifetime totals, numbered by campaign id.
SELECT row_number() OVER (ORDER BY campaign_id) AS position, * FROM ${campaign_totals}
