-- Payments by the days between their date and their writing, with the share covered so far.
WITH lags AS (
    SELECT CAST(CAST(updated_at AS DATE) - transaction_date AS INTEGER) AS lag_days,
           count(*) AS row_count, count(DISTINCT transaction_date) AS date_count
    FROM customer_transactions GROUP BY 1
)
SELECT *,
       (SELECT CAST(sum(row_count) AS DOUBLE) FROM lags AS upto WHERE upto.lag_days <= lags.lag_days)
       / (SELECT sum(row_count) FROM lags WHERE lag_days IS NOT NULL) AS covered_share
FROM lags
