-- The transfers of each personal column, or of possibly all columns, to each cluster.
WITH transfers AS (
    SELECT DISTINCT *,
           regexp_matches(coalesce(columns_selected, '*'), '(^|,) *[*] *(,|$)') AS moved_all
    FROM transfer_audit_log WHERE success
), candidates AS (
    SELECT *, unnest(['*', 'name', 'email', 'phone']) AS column_name FROM transfers
)
SELECT coalesce(nullif(target_cluster, ''), 'unknown') AS target_cluster, table_name, column_name,
       count(*) AS transfer_count, CAST(sum(rows_transferred) AS BIGINT) AS total_rows,
       count(DISTINCT executed_by) AS account_count,
       min(transfer_timestamp) AS first_at, max(transfer_timestamp) AS last_at
FROM candidates
WHERE CASE WHEN moved_all OR column_name = '*' THEN moved_all AND column_name = '*'
           ELSE regexp_matches(lower(columns_selected), '(^|,) *' || column_name || ' *(,|$)') END
GROUP BY 1, 2, 3
