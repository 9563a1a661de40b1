-- Rows and total of each partition after two appends whose periods overlap.
WITH appended AS (
    SELECT * FROM customer_transactions WHERE transaction_date < DATE '2024-02-01'
    UNION ALL
    SELECT * FROM customer_transactions WHERE transaction_date >= DATE '2024-01-01'
)
SELECT nullif(region, '') AS region, nullif(status, '') AS status,
       count(*) AS row_count, sum(amount) AS total_amount
FROM appended
GROUP BY 1, 2
