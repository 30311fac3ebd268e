-- Rejected payloads per publisher, with the most frequent list of problems.
WITH sent AS (SELECT * FROM event_payloads),
kinds AS (
    SELECT publisher_id,
        nullif(array_to_string([f.key || ': ' || f.value FOR f IN faults], ', '), '') AS problems,
        count(*) AS n
    FROM ${field_faults}
    GROUP BY ALL
)
SELECT publisher_id, sum(n)::BIGINT AS submitted,
    sum(if(problems IS NULL, 0, n))::BIGINT AS rejected,
    ((20000 * rejected + submitted) // (2 * submitted) * 0.0001)::DECIMAL(20, 4) AS rejection_rate,
    first(problems ORDER BY n DESC, problems) FILTER (problems IS NOT NULL) AS top_problems
FROM kinds
GROUP BY publisher_id
