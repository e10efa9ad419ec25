WITH fates AS (
    SELECT table_name, year,
        CASE WHEN NOT listed THEN 'dropped' WHEN NOT valid THEN 'rejected'
            WHEN NOT wins THEN 'superseded' WHEN was_stored IS NULL THEN 'inserted'
            WHEN changed THEN 'updated' ELSE 'unchanged'
        END AS fate
    FROM judged_rows
    LEFT JOIN (SELECT table_name, unitid, year, true AS was_stored FROM stored_rows)
        USING (table_name, unitid, year)
    LEFT JOIN (SELECT DISTINCT table_name, unitid, year, true AS changed FROM figure_changes)
        USING (table_name, unitid, year)
    WHERE table_name <> 'institution_ipeds_info'
)
SELECT table_name, year, count(*) AS rows_read,
    count(*) FILTER (fate = 'dropped') AS dropped,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated,
    count(*) FILTER (fate = 'unchanged') AS unchanged,
    coalesce(any_value(n), 0) AS rows_after
FROM fates
LEFT JOIN (SELECT table_name, year, count(*) AS n FROM merged_facts GROUP BY ALL)
    USING (table_name, year)
GROUP BY table_name, year
