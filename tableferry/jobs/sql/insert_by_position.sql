-- The replica's profiles together with the neighbouring region's.
SELECT * FROM replica_profiles
UNION ALL
SELECT customer_id, name, email, region, created_date
FROM customer_profiles WHERE region = 'REGION_C'
