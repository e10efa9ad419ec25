-- Every delivered row, once for each table that it goes to.
SELECT 'institution_ipeds_info' AS table_name, * FROM directory_rows
UNION ALL BY NAME
SELECT *
FROM scorecard_rows, (SELECT DISTINCT table_name FROM declared_columns)
WHERE table_name <> 'institution_ipeds_info'
