-- The columns of configured sources that no entry selects or uses in an expression.
WITH entries AS (
    SELECT lower(source_db) AS db_name, lower(source_table) AS table_name, column_list
    FROM transfer_specs
), sources AS (
    SELECT db_name, table_name, count(*) AS spec_count FROM entries
    GROUP BY 1, 2
    HAVING NOT bool_or(len(column_list) = 0 OR list_contains(column_list, '*'))
), used AS (
    SELECT db_name, table_name, lower(regexp_replace(unnest(column_list), ' AS [^ ]*$', '')) AS text
    FROM entries
)
SELECT db_name || '.' || table_name AS source_name, column_name, data_type, spec_count
FROM catalog_columns AS offered JOIN sources USING (db_name, table_name)
WHERE NOT EXISTS (
    SELECT 1 FROM used
    WHERE used.db_name = offered.db_name AND used.table_name = offered.table_name
      AND list_contains([text] || regexp_extract_all(text, '[a-z0-9_]+'), lower(column_name))
)
