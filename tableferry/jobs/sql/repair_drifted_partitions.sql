-- What each date's partition needs, judged by comparing all rows exactly.
WITH sides AS (
    SELECT transaction_id, customer_id, amount, transaction_date, region, status, updated_at,
           true AS is_source
    FROM customer_transactions WHERE region = 'REGION_B'
    UNION ALL
    SELECT *, false FROM replica_transactions
), copies AS (
    SELECT * EXCLUDE (is_source),
           count(*) FILTER (is_source) AS wanted, count(*) FILTER (NOT is_source) AS held
    FROM sides GROUP BY ALL
)
SELECT transaction_date,
       CASE WHEN sum(held) = 0 THEN 'added'
            WHEN sum(wanted) = 0 THEN 'dropped'
            WHEN bool_and(wanted = held) THEN 'kept'
            ELSE 'replaced' END AS action,
       CAST(sum(held) AS BIGINT) AS rows_before, CAST(sum(wanted) AS BIGINT) AS rows_after
FROM copies
GROUP BY transaction_date
