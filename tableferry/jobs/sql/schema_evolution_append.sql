-- The replica's profiles with nulls in the added columns, and the profiles written since.
SELECT * FROM customer_profiles
WHERE region = 'REGION_B' AND updated_at >= TIMESTAMP '2024-02-15 00:00:00'
UNION ALL
SELECT *, NULL, NULL FROM replica_profiles
