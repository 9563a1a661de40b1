-- Each table's transfers in the 30 days before the reporting date, and since.
SELECT table_name, count(*) AS transfer_count, CAST(sum(rows_transferred) AS BIGINT) AS total_rows,
       avg(duration_ms) AS avg_duration_ms,
       count(*) FILTER (success) AS success_count, count(*) FILTER (NOT success) AS failure_count
FROM transfer_audit_log
WHERE transfer_timestamp >= DATE '2024-03-31' - 30
GROUP BY table_name
ORDER BY transfer_count DESC, table_name
