-- The tables that email addresses reach, found breadth first, with the last link of the way.
WITH RECURSIVE listed AS (
    SELECT spec_id, lower(unnest(column_list)) AS entry FROM transfer_specs
), links AS (
    SELECT spec_id, lower(source_db || '.' || source_table) AS origin,
                    lower(target_db || '.' || target_table) AS destination
    FROM transfer_specs
    WHERE len(column_list) = 0 OR spec_id IN (
        SELECT spec_id FROM listed WHERE entry IN ('*', 'email') OR ends_with(entry, ' as email')
    )
), reached(table_name, hops, via_spec_id, via_table) USING KEY (table_name) AS (
    SELECT 'core.customer_profiles', 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT destination, min(reached.hops) + 1, min(spec_id), arg_min(origin, spec_id)
    FROM reached JOIN links ON origin = reached.table_name
    ANTI JOIN recurring.reached AS known ON known.table_name = destination
    GROUP BY destination
)
SELECT * FROM reached WHERE hops > 0
