WITH banded AS (
    SELECT cost,
        (row_number() OVER (ORDER BY cost DESC, patient_id) - 1) * 100 // count(*) OVER () AS index
    FROM (SELECT patient_id, coalesce(sum(paid_amount), 0) AS cost FROM claims GROUP BY ALL)
)
SELECT
    index::INTEGER + 1 AS band,
    count(*) AS patient_count,
    sum(cost)::DECIMAL(22, 2) AS total_paid,
    (sum(sum(cost)) OVER (ORDER BY index))::DOUBLE
        / nullif(sum(sum(cost)) OVER (), 0) AS cumulative_share
FROM banded
GROUP BY index
