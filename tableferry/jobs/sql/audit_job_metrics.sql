-- Each job's totals and overall rate.
SELECT job_id, count(DISTINCT table_name) AS tables_processed, count(*) AS transfer_count,
       count(*) FILTER (NOT success) AS failure_count,
       CAST(sum(rows_transferred) AS BIGINT) AS total_rows,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
       CASE WHEN sum(duration_ms) > 0
            THEN sum(rows_transferred) / (CAST(sum(duration_ms) AS DOUBLE) / 1000)
            ELSE 0 END AS rows_per_second
FROM transfer_audit_log
GROUP BY job_id
