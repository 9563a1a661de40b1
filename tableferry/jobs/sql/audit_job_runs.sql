-- Each job's runs, which pauses of more than ten minutes set apart.
WITH transfers AS (
    SELECT DISTINCT *,
           transfer_timestamp - to_microseconds(greatest(duration_ms, 0) * 1000) AS started
    FROM transfer_audit_log
), marked AS (
    SELECT *, max(transfer_timestamp) OVER (
        PARTITION BY job_id ORDER BY started RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS busy_until
    FROM transfers
), numbered AS (
    SELECT *, count(*) FILTER (started > busy_until + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY job_id ORDER BY started) AS run
    FROM marked
)
SELECT job_id, min(started) AS run_start, max(transfer_timestamp) AS run_end,
       count(*) AS transfer_count, count(DISTINCT table_name) AS table_count,
       count(*) FILTER (NOT success) AS failure_count,
       count(DISTINCT table_name) - count(DISTINCT table_name) FILTER (success)
           AS unrecovered_tables,
       CAST(sum(rows_transferred) AS BIGINT) AS total_rows
FROM numbered
GROUP BY job_id, run
