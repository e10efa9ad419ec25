WITH keyed AS (
    SELECT table_name, true AS present, unitid IN (SELECT unitid FROM directory) AS listed,
        count(*) OVER (
            PARTITION BY table_name, unitid, if(table_name = 'institution_ipeds_info', 0, year)
        ) AS copies
    FROM stored_rows
), keys AS (
    SELECT *
    FROM (SELECT DISTINCT table_name FROM declared_columns) LEFT JOIN keyed USING (table_name)
)
SELECT table_name, column_name, 'required' AS rule, count(present) AS rows_checked,
    count(present) - count(cell) AS violations
FROM stored_cells WHERE required GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'length', count(cell),
    count(*) FILTER (length(rtrim(cell, ' ')) > max_length)
FROM stored_cells WHERE max_length IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'range', count(cell),
    count(*) FILTER (try_cast(cell AS DOUBLE) NOT BETWEEN low AND high)
FROM stored_cells WHERE low IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'allowed', count(cell),
    count(*) FILTER (try_cast(cell AS INT) NOT IN allowed)
FROM stored_cells WHERE allowed IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, if(table_name = 'institution_ipeds_info', 'unitid', 'unitid,year'), 'unique',
    count(present), count(*) FILTER (copies > 1)
FROM keys GROUP BY table_name
UNION ALL
SELECT table_name, 'unitid', 'listed', count(present), count(present) FILTER (listed IS NOT true)
FROM keys WHERE table_name <> 'institution_ipeds_info' GROUP BY table_name
