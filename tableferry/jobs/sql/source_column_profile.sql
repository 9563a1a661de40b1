-- Counts, extremes and longest text of each column of the payments.
SELECT 'transaction_id' AS column_name, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_count,
       count(DISTINCT transaction_id) AS distinct_count,
       CAST(min(transaction_id) AS VARCHAR) AS min_value,
       CAST(max(transaction_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM customer_transactions
UNION ALL
SELECT 'customer_id', count(*), count(*) - count(customer_id),
       count(DISTINCT customer_id), CAST(min(customer_id) AS VARCHAR),
       CAST(max(customer_id) AS VARCHAR), NULL
FROM customer_transactions
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount),
       count(DISTINCT amount), CAST(min(amount) AS VARCHAR),
       CAST(max(amount) AS VARCHAR), NULL
FROM customer_transactions
UNION ALL
SELECT 'transaction_date', count(*), count(*) - count(transaction_date),
       count(DISTINCT transaction_date), CAST(min(transaction_date) AS VARCHAR),
       CAST(max(transaction_date) AS VARCHAR), NULL
FROM customer_transactions
UNION ALL
SELECT 'region', count(*), count(*) - count(region),
       count(DISTINCT region), min(region),
       max(region), CAST(max(length(region)) AS INTEGER)
FROM customer_transactions
UNION ALL
SELECT 'status', count(*), count(*) - count(status),
       count(DISTINCT status), min(status),
       max(status), CAST(max(length(status)) AS INTEGER)
FROM customer_transactions
UNION ALL
SELECT 'updated_at', count(*), count(*) - count(updated_at),
       count(DISTINCT updated_at), strftime(min(updated_at), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(updated_at), '%Y-%m-%d %H:%M:%S.%f'), NULL
FROM customer_transactions
UNION ALL
SELECT 'product_key', count(*), count(*) - count(product_key),
       count(DISTINCT product_key), CAST(min(product_key) AS VARCHAR),
       CAST(max(product_key) AS VARCHAR), NULL
FROM customer_transactions
UNION ALL
SELECT 'memo', count(*), count(*) - count(memo),
       count(DISTINCT memo), min(memo),
       max(memo), CAST(max(length(memo)) AS INTEGER)
FROM customer_transactions
