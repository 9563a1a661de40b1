-- The audited entries with failures since their last success, and the tables below their targets.
WITH RECURSIVE links AS (
    SELECT *, lower(source_db || '.' || source_table) AS source_name,
              lower(target_db || '.' || target_table) AS target_name
    FROM transfer_specs
), paths(upstream, downstream) AS (
    SELECT source_name, target_name FROM links
    UNION
    SELECT upstream, target_name FROM paths JOIN links ON source_name = downstream
), records AS (
    SELECT *, max(transfer_timestamp) FILTER (success)
                  OVER (PARTITION BY job_id, lower(table_name)) AS last_success_at
    FROM (SELECT DISTINCT * FROM transfer_audit_log)
), failing AS (
    SELECT job_id AS job, lower(table_name) AS source, last_success_at, count(*) AS failures_since
    FROM records WHERE last_success_at IS NULL OR transfer_timestamp > last_success_at
    GROUP BY 1, 2, 3
)
SELECT spec_id, job_id, target_name, last_success_at, failures_since,
       (SELECT count(*) FROM paths WHERE upstream = target_name AND downstream <> upstream)
           AS downstream_tables
FROM links JOIN failing ON job = job_id AND source = lower(source_table)
WHERE enable_audit
