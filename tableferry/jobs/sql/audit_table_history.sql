-- The 100 most recent records of the payments table.
SELECT * FROM transfer_audit_log
WHERE table_name = 'customer_transactions'
ORDER BY transfer_timestamp DESC, job_id, source_cluster NULLS FIRST, target_cluster NULLS FIRST,
         rows_transferred, duration_ms, success, error_message NULLS FIRST, executed_by NULLS FIRST,
         filter_applied NULLS FIRST, columns_selected NULLS FIRST
LIMIT 100
