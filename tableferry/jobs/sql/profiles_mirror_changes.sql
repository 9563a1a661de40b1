-- The inserts, updates and deletes that make the replica hold the home region's current customers.
WITH latest AS (
    SELECT customer_id, name, email, region, created_date FROM customer_profiles
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                 region DESC NULLS LAST, created_date DESC NULLS LAST
    ) = 1
), wanted AS (
    SELECT * FROM latest WHERE region = 'REGION_B'
), held AS (
    SELECT customer_id, count(*) AS copies FROM replica_profiles
    WHERE customer_id IS NOT NULL GROUP BY customer_id
), alike AS (
    SELECT * FROM wanted INTERSECT SELECT * FROM replica_profiles
)
SELECT customer_id,
       CASE WHEN copies IS NULL THEN 'insert' WHEN region IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       name, email, region, created_date, coalesce(copies, 0) AS rows_replaced
FROM wanted FULL JOIN held USING (customer_id)
WHERE copies IS DISTINCT FROM 1 OR customer_id NOT IN (SELECT customer_id FROM alike)
