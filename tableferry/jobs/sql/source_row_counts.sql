-- All rows and selected rows of each planned transfer's source.
SELECT 'customer_transactions' AS table_name, count(*) AS total_rows,
       count(*) FILTER (region = 'REGION_B' AND transaction_date >= DATE '2024-01-01')
           AS selected_rows
FROM customer_transactions
UNION ALL
SELECT 'customer_profiles', count(*), count(*) FILTER (region = 'REGION_B') FROM customer_profiles
UNION ALL
SELECT 'ledger_entries', count(*), count(*) FILTER (region = 'B' AND txn_date >= '2024-01-01')
FROM ledger_entries
UNION ALL
SELECT 'product_catalog', count(*), count(*) FROM product_catalog
