-- The financial rows after both feeds are loaded, under the updated directory.
WITH updated AS (
    SELECT unitid, stabbr AS state, ccbasic AS carnegie_class FROM merged_directory
), winners AS (
    SELECT * FROM winning_facts WHERE table_name = 'institution_financial'
)
SELECT *
FROM (
    SELECT * FROM winners
    UNION ALL BY NAME SELECT * FROM institution_financial ANTI JOIN winners USING (unitid, year)
) JOIN updated USING (unitid)
