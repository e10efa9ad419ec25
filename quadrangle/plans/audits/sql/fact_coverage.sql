WITH years AS (
    SELECT DISTINCT year FROM stored_rows WHERE table_name <> 'institution_ipeds_info'
), pairs AS (
    SELECT year, list(table_name) AS holders
    FROM directory CROSS JOIN years LEFT JOIN stored_rows USING (unitid, year)
    GROUP BY unitid, year
)
SELECT year,
    'institution_scorecard_info' IN holders AS in_info,
    'institution_financial' IN holders AS in_financial,
    'institution_admissions' IN holders AS in_admissions,
    'institution_completion' IN holders AS in_completion,
    count(*) AS institutions
FROM pairs
GROUP BY ALL
