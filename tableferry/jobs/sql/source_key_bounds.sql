-- The extremes of each split key under its filter.
SELECT 'customer_transactions' AS table_name, 'customer_id' AS column_name,
       min(customer_id) AS min_value, max(customer_id) AS max_value
FROM customer_transactions WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
UNION ALL
SELECT 'customer_profiles', 'customer_id', min(customer_id), max(customer_id)
FROM customer_profiles WHERE region = 'REGION_B'
UNION ALL
SELECT 'ledger_entries', 'txn_id', min(txn_id), max(txn_id) FROM ledger_entries WHERE region = 'Z'
UNION ALL
SELECT 'product_catalog', 'product_key', min(product_key), max(product_key) FROM product_catalog
UNION ALL
SELECT 'customer', 'c_nationkey', min(c_nationkey), max(c_nationkey) FROM customer
