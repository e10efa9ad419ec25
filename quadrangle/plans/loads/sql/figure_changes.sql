-- The old and the new value, as text, of every column that a load changes in a stored fact row.
WITH old AS (
    FROM (SELECT unitid, year, COLUMNS(* EXCLUDE (unitid, year))::VARCHAR FROM stored_rows)
    UNPIVOT INCLUDE NULLS (
        old_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, unitid, year)))
    )
), new AS (
    FROM (
        SELECT unitid, year, load_seq, COLUMNS(* EXCLUDE (unitid, year, load_seq))::VARCHAR
        FROM winning_facts WHERE listed
    ) UNPIVOT INCLUDE NULLS (
        new_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, unitid, year, load_seq)))
    )
)
SELECT *
FROM old JOIN new USING (table_name, unitid, year, column_name)
JOIN declared_columns USING (table_name, column_name)
WHERE old_value IS DISTINCT FROM new_value
