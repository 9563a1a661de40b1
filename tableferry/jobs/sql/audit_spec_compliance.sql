-- The successful transfers that no current entry accounts for.
WITH configured AS (
    SELECT job_id, lower(source_table) AS source, coalesce(row_filter, '') AS row_filter,
           coalesce(list_aggregate(column_list, 'string_agg', ','), '') AS column_text
    FROM transfer_specs
), logged AS (
    SELECT *, row_number() OVER () AS record_no FROM transfer_audit_log WHERE success
), judged AS (
    SELECT logged.job_id, table_name, rows_transferred, transfer_timestamp, CASE
        WHEN bool_or(row_filter = coalesce(filter_applied, '')
                     AND column_text = coalesce(columns_selected, '')) THEN NULL
        WHEN count(source) = 0 THEN 'not_configured'
        WHEN filter_applied IS NULL AND columns_selected IS NULL THEN 'not_recorded'
        WHEN NOT bool_or(row_filter = coalesce(filter_applied, '')) THEN 'filter_differs'
        ELSE 'columns_differ' END AS finding
    FROM logged
    LEFT JOIN configured ON configured.job_id = logged.job_id AND source = lower(table_name)
    GROUP BY record_no, 1, 2, 3, 4, filter_applied, columns_selected
)
SELECT job_id, table_name, finding, count(*) AS transfer_count,
       CAST(sum(rows_transferred) AS BIGINT) AS total_rows, max(transfer_timestamp) AS last_at
FROM judged WHERE finding IS NOT NULL
GROUP BY job_id, table_name, finding
