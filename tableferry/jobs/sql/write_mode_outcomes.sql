-- The effect of each write mode on an absent target and on one that holds the replica.
WITH trials(write_mode, target_existed, success, keeps_old, takes_new) AS (
    VALUES ('overwrite', false, true, false, true), ('overwrite', true, true, false, true),
           ('APPEND', false, true, false, true), ('APPEND', true, true, true, true),
           ('ignore', false, true, false, true), ('ignore', true, true, true, false),
           ('error', false, true, false, true), ('error', true, false, true, false),
           ('refresh', false, true, false, true), ('refresh', true, true, false, true)
), candidates AS (
    SELECT customer_id, true AS is_new FROM customer_profiles WHERE region = 'REGION_B'
    UNION ALL
    SELECT customer_id, false FROM replica_profiles
)
SELECT write_mode, target_existed, success,
       CASE WHEN success THEN (SELECT count(*) FROM candidates WHERE is_new) ELSE 0 END
           AS rows_transferred,
       count(is_new) AS target_rows, count(DISTINCT customer_id) AS target_customers
FROM trials LEFT JOIN candidates ON (is_new AND takes_new) OR (NOT is_new AND keeps_old)
GROUP BY write_mode, target_existed, success
