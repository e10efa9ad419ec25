-- with: scorecard_rows_with_and_without_markers AS scorecard_rows
WITH filled AS (
    SELECT table_name, load_seq, count(*) AS cells
    FROM (
        FROM (SELECT * EXCLUDE (unitid, year) FROM scorecard_rows)
        UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_seq))))
    ) JOIN declared_columns USING (column_name)
    GROUP BY ALL
), known AS (
    SELECT table_name, unitid, year, true AS existed FROM stored_rows
    UNION SELECT table_name, unitid, year, true FROM judged_rows WHERE valid AND load_seq % 2 = 0
), rejected AS (
    SELECT table_name, load_seq + 1 AS load_seq
    FROM judged_rows
    WHERE load_seq % 2 = 0 AND listed AND NOT valid AND table_name <> 'institution_ipeds_info'
)
SELECT table_name, ((load_seq - 1) // 2)::BIGINT AS load_seq, unitid, year::SMALLINT AS year,
    CASE WHEN NOT valid THEN 'still_invalid' WHEN NOT wins THEN 'superseded'
        WHEN existed THEN 'replaced' ELSE 'inserted'
    END AS outcome,
    if(wins, coalesce(cells, 0), NULL)::INT AS values_written
FROM rejected
JOIN judged_rows USING (table_name, load_seq)
LEFT JOIN filled USING (table_name, load_seq)
LEFT JOIN known USING (table_name, unitid, year)
