-- Each audited entry's last attempt and success, the failures since, and its state.
WITH records AS (
    SELECT *, max(transfer_timestamp) FILTER (success)
                  OVER (PARTITION BY job_id, lower(table_name)) AS last_success_at
    FROM (SELECT DISTINCT * FROM transfer_audit_log)
), histories AS (
    SELECT job_id AS job, lower(table_name) AS source, last_success_at,
           max(transfer_timestamp) AS last_attempt_at,
           count(*) FILTER (last_success_at IS NULL OR transfer_timestamp > last_success_at)
               AS failures
    FROM records GROUP BY 1, 2, 3
)
SELECT spec_id, last_attempt_at, last_success_at, coalesce(failures, 0) AS failures_since,
       CASE WHEN last_attempt_at IS NULL THEN 'never_run'
            WHEN last_success_at IS NULL THEN 'never_succeeded'
            WHEN last_success_at < DATE '2024-03-31' - 30 THEN 'stale'
            ELSE 'fresh' END AS state
FROM transfer_specs LEFT JOIN histories ON job = job_id AND source = lower(source_table)
WHERE enable_audit
