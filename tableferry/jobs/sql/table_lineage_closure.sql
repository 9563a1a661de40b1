-- Every pair of tables that a chain of transfers connects, found breadth first.
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(source_db || '.' || source_table) AS origin,
                    lower(target_db || '.' || target_table) AS destination
    FROM transfer_specs WHERE origin <> destination
), paths(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT origin, destination, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.upstream, destination, paths.hops + 1
    FROM paths JOIN links ON origin = paths.downstream
    ANTI JOIN recurring.paths AS known
        ON known.upstream = paths.upstream AND known.downstream = destination
    WHERE paths.upstream <> destination
)
SELECT *, upstream NOT IN (SELECT destination FROM links) AS is_origin FROM paths
