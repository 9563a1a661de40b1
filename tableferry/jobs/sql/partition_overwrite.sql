-- The replica with those March dates replaced that the source has rows for.
WITH fresh AS (
    SELECT transaction_id, customer_id, amount, transaction_date, region, status, updated_at
    FROM customer_transactions
    WHERE region = 'REGION_B' AND transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM replica_transactions AS kept
WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE fresh.transaction_date = kept.transaction_date)
