-- Every declared column with each of its stored values as text, or once if its table is empty.
SELECT *
FROM declared_columns
LEFT JOIN (
    FROM (SELECT true AS present, COLUMNS(*)::VARCHAR FROM stored_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
) USING (table_name, column_name)
