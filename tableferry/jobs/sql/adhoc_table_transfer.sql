-- The contact details of every home-region profile row.
SELECT customer_id, name, email, region FROM customer_profiles WHERE region = 'REGION_B'
