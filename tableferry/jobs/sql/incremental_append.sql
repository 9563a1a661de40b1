-- The replica together with the home region's payments written after its newest.
SELECT * FROM replica_transactions
UNION ALL
SELECT transaction_id, customer_id, amount, transaction_date, region, status, updated_at
FROM customer_transactions
WHERE region = 'REGION_B'
  AND updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM replica_transactions)
