-- What the check of column names says to each entry, and the names that its target lacks.
WITH tables AS (
    SELECT db_name, table_name, list(column_name) AS names, list(lower(column_name)) AS folded
    FROM catalog_columns GROUP BY 1, 2
), entries AS (
    SELECT spec_id, column_list, s.names AS source_names, t.names AS target_names, t.folded,
           len(column_list) = 0 OR list_contains(column_list, '*') AS selects_all
    FROM transfer_specs
    LEFT JOIN tables AS s ON s.db_name = lower(source_db) AND s.table_name = lower(source_table)
    LEFT JOIN tables AS t ON t.db_name = lower(target_db) AND t.table_name = lower(target_table)
), incoming AS (
    SELECT spec_id, unnest(source_names) AS name FROM entries WHERE selects_all
    UNION
    SELECT spec_id, string_split(unnest(column_list), ' AS ')[-1] FROM entries WHERE NOT selects_all
), missing AS (
    SELECT spec_id, string_agg(name, ',' ORDER BY name) AS missing_columns,
           bool_and(list_contains(folded, lower(name))) AS case_only
    FROM incoming JOIN entries USING (spec_id)
    WHERE source_names IS NOT NULL AND name IS NOT NULL AND NOT list_contains(target_names, name)
    GROUP BY spec_id
)
SELECT spec_id,
       CASE WHEN source_names IS NULL THEN 'no_source'
            WHEN target_names IS NULL THEN 'new_target'
            WHEN missing_columns IS NOT NULL THEN 'rejected'
            ELSE 'passed' END AS verdict,
       missing_columns, coalesce(case_only, false) AS case_only
FROM entries LEFT JOIN missing USING (spec_id)
