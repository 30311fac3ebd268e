-- The earlier hourly rollup in the library's types.
SELECT * REPLACE (timezone('UTC', event_hour) AS event_hour, spend::DECIMAL(20, 4) AS spend)
FROM prior_hourly
