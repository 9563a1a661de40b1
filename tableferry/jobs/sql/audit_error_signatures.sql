-- Failures grouped by their message's first line, without its quoted names and numbers.
WITH headlines AS (
    SELECT *, trim(regexp_extract(error_message, '^[^\r\n]*'), ' ') AS headline
    FROM transfer_audit_log WHERE NOT success
), shapes AS (
    SELECT *, regexp_replace(regexp_replace(headline, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g')
                  AS shape
    FROM headlines
)
SELECT coalesce(nullif(shape, ''), 'Unknown error') AS signature, count(*) AS failure_count,
       count(DISTINCT job_id) AS job_count, count(DISTINCT table_name) AS table_count,
       min(transfer_timestamp) AS first_at, max(transfer_timestamp) AS last_at
FROM shapes
GROUP BY 1
