-- The pauses after a job's runs, the open one included, that its rhythm doesn't explain.
WITH transfers AS (
    SELECT job_id, transfer_timestamp AS ended,
           transfer_timestamp - to_microseconds(greatest(duration_ms, 0) * 1000) AS started
    FROM transfer_audit_log
), runs AS (
    SELECT DISTINCT job_id, started FROM transfers
    QUALIFY coalesce(started - INTERVAL 10 MINUTE > max(ended) OVER (
        PARTITION BY job_id ORDER BY started RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ), true)
), pauses AS (
    SELECT job_id, started AS last_run_at,
           lead(started) OVER (PARTITION BY job_id ORDER BY started) AS next_run_at,
           (epoch_us(coalesce(next_run_at, TIMESTAMP '2024-03-31')) - epoch_us(started)) // 1000000
               AS gap_seconds
    FROM runs
), rhythms AS (
    SELECT job_id, median(gap_seconds) AS usual, quantile_cont(gap_seconds, 0.85) AS long
    FROM pauses WHERE next_run_at IS NOT NULL GROUP BY job_id HAVING count(*) >= 5
)
SELECT pauses.*, usual AS usual_gap_seconds
FROM pauses JOIN rhythms USING (job_id)
WHERE gap_seconds > 1.75 * usual AND gap_seconds > long + 3 * (long - usual)
