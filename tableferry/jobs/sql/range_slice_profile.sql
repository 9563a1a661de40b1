-- The rows in each of up to 20 equally wide ranges of customer ids.
WITH selected AS (
    SELECT customer_id FROM customer_transactions
    WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
), extent AS (
    SELECT min(customer_id) AS lo, CAST(max(customer_id) AS HUGEINT) - min(customer_id) AS span,
           count(*) AS total
    FROM selected
), ranges AS (
    SELECT *, nullif(least(20, span), 0) AS n FROM extent
), placed AS (
    SELECT customer_id, total, n,
           coalesce((customer_id - (lo + (span % n + 1) // 2)) // (span // n), 0) AS place
    FROM selected, ranges
)
SELECT CAST(greatest(0, least(place, n - 1)) AS INTEGER) AS slice_no, count(*) AS row_count,
       min(customer_id) AS min_id, max(customer_id) AS max_id,
       CAST(count(*) AS DOUBLE) / min(total) AS row_share
FROM placed
GROUP BY 1
