-- Each entry's longest chain of dependencies, unless it is on or behind a cycle of them.
WITH RECURSIVE needs AS (
    SELECT later.spec_id, earlier.spec_id AS needed
    FROM transfer_specs AS later JOIN transfer_specs AS earlier
      ON lower(later.source_db) = lower(earlier.target_db)
     AND lower(later.source_table) = lower(earlier.target_table)
     AND later.spec_id <> earlier.spec_id
), ancestry(spec_id, ancestor) AS (
    SELECT * FROM needs
    UNION
    SELECT ancestry.spec_id, needed FROM ancestry JOIN needs ON needs.spec_id = ancestor
), stuck AS (
    SELECT DISTINCT spec_id FROM ancestry
    WHERE ancestor IN (SELECT spec_id FROM ancestry WHERE spec_id = ancestor)
), chains(spec_id, links) AS (
    SELECT spec_id, 0 FROM transfer_specs ANTI JOIN stuck USING (spec_id)
    UNION
    SELECT needs.spec_id, links + 1 FROM chains JOIN needs ON needed = chains.spec_id
    ANTI JOIN stuck ON stuck.spec_id = needs.spec_id
), waves AS (
    SELECT spec_id, max(links) AS wave FROM chains GROUP BY spec_id
)
SELECT spec_id, job_id, wave, wave IS NULL AS blocked, count(needed) AS dependency_count
FROM transfer_specs LEFT JOIN waves USING (spec_id) LEFT JOIN needs USING (spec_id)
GROUP BY spec_id, job_id, wave
