-- The successes that moved under a third, or over three times, the median of the seven before.
WITH observations AS (
    SELECT job_id, table_name, transfer_timestamp, max(rows_transferred) AS rows_transferred
    FROM transfer_audit_log WHERE success GROUP BY 1, 2, 3
), judged AS (
    SELECT *, quantile_disc(rows_transferred, 0.5) OVER earlier AS usual_rows
    FROM observations
    WINDOW earlier AS (
        PARTITION BY job_id, table_name ORDER BY transfer_timestamp
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 7
)
SELECT *, CASE WHEN 3 * rows_transferred < usual_rows THEN 'drop' ELSE 'spike' END AS kind
FROM judged
WHERE 3 * rows_transferred < usual_rows OR rows_transferred > 3 * usual_rows
