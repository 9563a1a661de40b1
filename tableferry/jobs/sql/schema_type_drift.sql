-- The columns in which a configured source and its target differ, and how.
WITH typed AS (
    SELECT db_name, table_name, column_name, replace(lower(data_type), ' ', '') AS sql_type
    FROM catalog_columns
), sized AS (
    SELECT *, nullif(list_position(['tinyint', 'smallint', 'int', 'bigint'], sql_type), 0) AS width,
           TRY_CAST(regexp_extract(sql_type, '^decimal\((\d+),(\d+)\)$', 1) AS BIGINT) AS digits,
           TRY_CAST(regexp_extract(sql_type, '^decimal\((\d+),(\d+)\)$', 2) AS BIGINT) AS decimals
    FROM typed
), tables AS (
    SELECT DISTINCT db_name, table_name FROM catalog_columns
), pairs AS (
    SELECT DISTINCT s.db_name AS s_db, s.table_name AS s_table,
                    t.db_name AS t_db, t.table_name AS t_table
    FROM transfer_specs
    JOIN tables AS s ON s.db_name = lower(source_db) AND s.table_name = lower(source_table)
    JOIN tables AS t ON t.db_name = lower(target_db) AND t.table_name = lower(target_table)
), names AS (
    SELECT pairs.*, column_name FROM pairs JOIN typed ON db_name = s_db AND table_name = s_table
    UNION
    SELECT pairs.*, column_name FROM pairs JOIN typed ON db_name = t_db AND table_name = t_table
)
SELECT s_db || '.' || s_table AS source_name, t_db || '.' || t_table AS target_name,
       names.column_name, s.sql_type AS source_type, t.sql_type AS target_type,
       CASE WHEN t.sql_type IS NULL THEN 'source_only'
            WHEN s.sql_type IS NULL THEN 'target_only'
            WHEN t.width > s.width OR (s.sql_type = 'float' AND t.sql_type = 'double')
                 OR (t.decimals >= s.decimals AND t.digits - t.decimals >= s.digits - s.decimals)
                THEN 'widened'
            ELSE 'incompatible' END AS drift
FROM names
LEFT JOIN sized AS s
    ON s.db_name = s_db AND s.table_name = s_table AND s.column_name = names.column_name
LEFT JOIN sized AS t
    ON t.db_name = t_db AND t.table_name = t_table AND t.column_name = names.column_name
WHERE s.sql_type IS DISTINCT FROM t.sql_type
