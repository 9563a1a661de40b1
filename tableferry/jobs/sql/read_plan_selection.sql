-- The split column that each entry's column list offers, its type, and the resulting read mode.
WITH listed AS (
    SELECT spec_id, unnest(column_list) AS entry, generate_subscripts(column_list, 1) AS place
    FROM transfer_specs WHERE parallelism > 1
), ranked AS (
    SELECT *, CASE WHEN lower(entry) = 'id' THEN 1
                   WHEN ends_with(lower(entry), '_id') THEN 2
                   WHEN contains(lower(entry), 'key') THEN 3 END AS fit
    FROM listed
), chosen AS (
    SELECT spec_id, first(entry ORDER BY fit, place) AS split_column
    FROM ranked WHERE fit IS NOT NULL GROUP BY spec_id
), typed AS (
    SELECT spec_id, parallelism, split_column, min(data_type) AS split_type
    FROM transfer_specs LEFT JOIN chosen USING (spec_id)
    LEFT JOIN catalog_columns ON db_name = lower(source_db) AND table_name = lower(source_table)
                             AND lower(column_name) = lower(split_column)
    GROUP BY 1, 2, 3
), judged AS (
    SELECT *, starts_with(lower(split_type), 'decimal') OR lower(split_type) IN
        ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double', 'date', 'timestamp') AS ranged
    FROM typed
)
SELECT spec_id, split_column, split_type,
       CASE WHEN ranged THEN 'range' ELSE 'single' END AS read_mode,
       CASE WHEN ranged THEN parallelism ELSE 1 END AS max_slices
FROM judged
