-- The customers with copied payments but no copied profile, and why it is missing.
WITH orphans AS (
    SELECT customer_id, count(*) AS transaction_rows, sum(amount) AS total_amount
    FROM replica_transactions ANTI JOIN replica_profiles USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, CASE
    WHEN customer_id IN (SELECT customer_id FROM customer_profiles WHERE region = 'REGION_B')
        THEN 'not_copied'
    WHEN customer_id IN (SELECT customer_id FROM customer_profiles) THEN 'filtered_out'
    ELSE 'unknown_customer' END AS cause
FROM orphans
