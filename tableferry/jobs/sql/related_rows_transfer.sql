-- The sizes of one region's consistent subset of profiles, payments and products.
WITH people AS (SELECT * FROM customer_profiles WHERE region = 'REGION_D'),
bought AS (
    SELECT * FROM customer_transactions WHERE customer_id IN (SELECT customer_id FROM people)
),
goods AS (SELECT * FROM product_catalog WHERE product_key IN (SELECT product_key FROM bought))
SELECT 'customer_profiles' AS table_name, (SELECT count(*) FROM customer_profiles) AS source_rows,
       count(*) AS target_rows, count(DISTINCT customer_id) AS target_keys
FROM people
UNION ALL
SELECT 'customer_transactions', (SELECT count(*) FROM customer_transactions),
       count(*), count(DISTINCT transaction_id)
FROM bought
UNION ALL
SELECT 'product_catalog', (SELECT count(*) FROM product_catalog),
       count(*), count(DISTINCT product_key)
FROM goods
