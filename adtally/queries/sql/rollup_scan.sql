-- The earlier daily rollup in the library's types.
SELECT * REPLACE (
    ctr::DECIMAL(20, 4) AS ctr,
    total_spend::DECIMAL(20, 4) AS total_spend,
    timezone('UTC', updated_at) AS updated_at
)
FROM prior_daily
