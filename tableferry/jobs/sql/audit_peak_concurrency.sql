-- Each source cluster's greatest number of running transfers at any start of each day.
WITH transfers AS (
    SELECT coalesce(nullif(source_cluster, ''), 'unknown') AS source_cluster,
           transfer_timestamp - to_microseconds(duration_ms * 1000) AS started,
           transfer_timestamp AS ended
    FROM (SELECT DISTINCT * FROM transfer_audit_log WHERE duration_ms > 0)
), edges AS (
    SELECT source_cluster, started AS instant, 1 AS step FROM transfers
    UNION ALL
    SELECT source_cluster, ended, -1 FROM transfers
), loads AS (
    SELECT *, sum(step) OVER (PARTITION BY source_cluster ORDER BY instant) AS running FROM edges
)
SELECT source_cluster, CAST(instant AS DATE) AS start_date, count(*) AS transfers_started,
       CAST(max(running) AS BIGINT) AS peak_transfers,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads WHERE step = 1
GROUP BY 1, 2
