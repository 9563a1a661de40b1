-- Each date's rows and total at the source and in the replica.
WITH ours AS (
    SELECT transaction_date, count(*) AS n, sum(amount) AS total
    FROM customer_transactions WHERE region = 'REGION_B' GROUP BY 1
), theirs AS (
    SELECT transaction_date, count(*) AS n, sum(amount) AS total FROM replica_transactions GROUP BY 1
), paired AS (
    SELECT coalesce(ours.transaction_date, theirs.transaction_date) AS transaction_date,
           coalesce(ours.n, 0) AS source_rows, coalesce(theirs.n, 0) AS target_rows,
           coalesce(ours.total, 0) AS source_amount, coalesce(theirs.total, 0) AS target_amount
    FROM ours FULL JOIN theirs ON ours.transaction_date IS NOT DISTINCT FROM theirs.transaction_date
)
SELECT *, CASE WHEN target_rows = 0 THEN 'missing_in_target'
               WHEN source_rows = 0 THEN 'only_in_target'
               WHEN source_rows <> target_rows THEN 'count_differs'
               WHEN source_amount <> target_amount THEN 'amount_differs'
               ELSE 'matched' END AS verdict
FROM paired
