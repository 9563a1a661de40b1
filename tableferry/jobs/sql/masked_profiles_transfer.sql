-- Every profile with its address reduced to a hash and a domain.
WITH cleaned AS (SELECT *, nullif(lower(trim(email, ' ')), '') AS address FROM customer_profiles)
SELECT customer_id, sha256(address) AS email_hash,
       CASE WHEN contains(address, '@') THEN string_split(address, '@')[-1] END AS email_domain,
       region, CAST(year(created_date) AS INTEGER) AS created_year
FROM cleaned
