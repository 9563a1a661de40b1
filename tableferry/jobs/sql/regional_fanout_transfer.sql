-- What each region's table, and the table of all other rows, holds.
WITH targets(target_table, region) AS (
    VALUES ('transactions_a', 'REGION_A'), ('transactions_b', 'REGION_B'),
           ('transactions_c', 'REGION_C'), ('transactions_d', 'REGION_D'),
           ('transactions_e', 'REGION_E'), ('transactions_unrouted', NULL)
), routed AS (
    SELECT coalesce(target_table, 'transactions_unrouted') AS sent_to, customer_id, amount
    FROM customer_transactions LEFT JOIN targets USING (region)
)
SELECT target_table, count(sent_to) AS row_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS total_amount
FROM targets LEFT JOIN routed ON sent_to = target_table
GROUP BY target_table
