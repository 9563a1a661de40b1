-- The home region's active customers who joined from 2024 on.
SELECT customer_id AS id, name, email, created_date
FROM customer_profiles
WHERE region = 'REGION_B' AND status = 'ACTIVE' AND created_date >= DATE '2024-01-01'
