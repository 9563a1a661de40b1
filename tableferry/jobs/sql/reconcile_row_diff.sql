-- The distinct payment rows that source and replica hold unequally often.
WITH sides AS (
    SELECT transaction_id, customer_id, amount, transaction_date, region, status, updated_at,
           true AS is_source
    FROM customer_transactions WHERE region = 'REGION_B'
    UNION ALL
    SELECT *, false FROM replica_transactions
)
SELECT * EXCLUDE (is_source),
       count(*) FILTER (is_source) AS source_copies, count(*) FILTER (NOT is_source) AS target_copies
FROM sides
GROUP BY ALL
HAVING source_copies <> target_copies
