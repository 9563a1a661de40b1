-- The targets of several entries of which at least one overwrites.
WITH entries AS (
    SELECT *, lower(coalesce(write_mode, '')) NOT IN ('append', 'ignore', 'error', 'errorifexists')
                  AS overwrites
    FROM transfer_specs
)
SELECT lower(target_db || '.' || target_table) AS target_name, count(*) AS spec_count,
       count(*) FILTER (overwrites) AS overwrite_count, count(DISTINCT job_id) AS job_count,
       count(DISTINCT lower(source_db || '.' || source_table)) AS source_count,
       min(spec_id) FILTER (overwrites) AS first_overwrite_spec
FROM entries
GROUP BY 1
HAVING count(*) > 1 AND bool_or(overwrites)
