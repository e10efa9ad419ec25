-- The rows of all five stored tables.
SELECT 'institution_ipeds_info' AS table_name, * FROM institution_ipeds_info
UNION ALL BY NAME
SELECT 'institution_scorecard_info' AS table_name, * FROM institution_scorecard_info
UNION ALL BY NAME SELECT 'institution_financial' AS table_name, * FROM institution_financial
UNION ALL BY NAME SELECT 'institution_admissions' AS table_name, * FROM institution_admissions
UNION ALL BY NAME SELECT 'institution_completion' AS table_name, * FROM institution_completion
