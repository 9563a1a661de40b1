-- Every record of the regional job, newest first.
SELECT * FROM transfer_audit_log WHERE job_id = 'regional-sync' ORDER BY transfer_timestamp DESC
