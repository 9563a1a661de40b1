-- The sequences of two or more failures of a job's table, grouped by the success that follows.
WITH records AS (
    SELECT *, min(transfer_timestamp) FILTER (success)
                  OVER (PARTITION BY job_id, table_name ORDER BY transfer_timestamp DESC)
                  AS recovered_at
    FROM (SELECT DISTINCT * FROM transfer_audit_log)
)
SELECT job_id, table_name, min(transfer_timestamp) AS first_failure_at,
       max(transfer_timestamp) AS last_failure_at, count(*) AS failure_count, recovered_at
FROM records WHERE NOT success
GROUP BY job_id, table_name, recovered_at
HAVING count(*) > 1
