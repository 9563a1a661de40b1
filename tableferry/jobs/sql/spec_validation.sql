-- One row for each entry and problem that it has.
WITH tables AS (
    SELECT db_name, table_name, list(lower(column_name)) AS source_names
    FROM catalog_columns GROUP BY 1, 2
), entries AS (
    SELECT *, len(column_list) = 0 OR list_contains(column_list, '*') AS selects_all
    FROM transfer_specs
    LEFT JOIN tables ON db_name = lower(source_db) AND table_name = lower(source_table)
), listed AS (
    SELECT spec_id, job_id, source_names, unnest(column_list) AS entry
    FROM entries WHERE NOT selects_all
), selected AS (
    SELECT spec_id, lower(string_split(entry, ' AS ')[-1]) AS name FROM listed
    UNION
    SELECT spec_id, unnest(source_names) FROM entries WHERE selects_all
), partitioned AS (
    SELECT spec_id, job_id, lower(unnest(partition_cols)) AS name
    FROM entries WHERE source_names IS NOT NULL
)
SELECT spec_id, 'unknown_mode' AS problem, job_id FROM entries
WHERE lower(write_mode) NOT IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists')
UNION
SELECT spec_id, 'blank_filter', job_id FROM entries WHERE trim(row_filter, ' ') = ''
UNION
SELECT spec_id, 'self_copy', job_id FROM entries
WHERE lower(source_db) = lower(target_db) AND lower(source_table) = lower(target_table)
UNION
SELECT spec_id, 'unknown_source', job_id FROM entries WHERE source_names IS NULL
UNION
SELECT spec_id, 'unknown_column', job_id FROM listed
WHERE regexp_full_match(entry, '[A-Za-z0-9_]+') AND NOT list_contains(source_names, lower(entry))
UNION
SELECT spec_id, 'partition_not_selected', job_id
FROM partitioned ANTI JOIN selected USING (spec_id, name) WHERE name IS NOT NULL
