-- The ten longest successful transfers of each route.
WITH routed AS (
    SELECT * REPLACE (coalesce(nullif(source_cluster, ''), 'unknown') AS source_cluster,
                      coalesce(nullif(target_cluster, ''), 'unknown') AS target_cluster)
    FROM (SELECT DISTINCT * FROM transfer_audit_log WHERE success)
)
SELECT source_cluster, target_cluster,
       CAST(row_number() OVER (
           PARTITION BY source_cluster, target_cluster
           ORDER BY duration_ms DESC, transfer_timestamp, job_id, table_name, rows_transferred
       ) AS INTEGER) AS place,
       job_id, table_name, transfer_timestamp, rows_transferred, duration_ms,
       CASE WHEN duration_ms > 0 THEN rows_transferred / (CAST(duration_ms AS DOUBLE) / 1000)
            ELSE 0 END AS rows_per_second
FROM routed
QUALIFY place <= 10
