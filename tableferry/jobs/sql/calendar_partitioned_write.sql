-- Rows and total of each calendar day's partition.
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day,
       count(*) AS row_count, sum(amount) AS total_amount
FROM customer_transactions
GROUP BY transaction_date
