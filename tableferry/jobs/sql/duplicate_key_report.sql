-- The payment ids with several rows, and whether one version of them is the newest.
WITH versions AS (
    SELECT transaction_id, updated_at,
           rank() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) AS age
    FROM (SELECT DISTINCT * FROM customer_transactions)
), repeated AS (
    SELECT transaction_id, count(*) AS row_count FROM customer_transactions
    GROUP BY transaction_id HAVING count(*) > 1
)
SELECT transaction_id, row_count, count(*) AS version_count, max(updated_at) AS last_updated_at,
       CASE WHEN count(*) = 1 THEN 'exact_repeat'
            WHEN count(*) FILTER (age = 1) = 1 THEN 'revised'
            ELSE 'ambiguous' END AS kind
FROM versions JOIN repeated USING (transaction_id)
GROUP BY transaction_id, row_count
