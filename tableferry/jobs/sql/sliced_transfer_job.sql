-- The rows in each configured slice of the bookings and the payments, and in each whole table.
WITH labelled AS (
    SELECT 'ledger_entries' AS table_name,
           CASE WHEN txn_date IS NULL THEN 3 WHEN txn_date < '2024-01-01' THEN 0
                WHEN txn_date < '2024-03-01' THEN 1 ELSE 2 END AS slice_no, 1 AS n
    FROM ledger_entries
    UNION ALL
    SELECT 'customer_transactions',
           least(9, greatest(0, coalesce((transaction_date - DATE '2023-11-01') // 15, 0))), 1
    FROM customer_transactions
    UNION ALL SELECT 'ledger_entries', unnest(range(4)), 0
    UNION ALL SELECT 'customer_transactions', unnest(range(10)), 0
)
SELECT table_name, slice_no::INT AS slice_no, sum(n)::BIGINT AS slice_rows,
       (sum(sum(n)) OVER (PARTITION BY table_name))::BIGINT AS target_rows
FROM labelled GROUP BY table_name, slice_no
