SELECT table_name, year, count(*) AS rows_before,
    count(*) FILTER (unitid IN (SELECT unitid FROM institution_removals)) AS rows_deleted,
    count(*) FILTER (
        NOT EXISTS (FROM institution_removals AS removal WHERE removal.unitid = stored.unitid)
    ) AS rows_after
FROM stored_rows AS stored
GROUP BY table_name, year
