WITH newest AS (
    SELECT *
    FROM (FROM directory_entries UNION ALL BY NAME FROM institution_ipeds_info)
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unitid ORDER BY year DESC, load_seq DESC NULLS LAST) = 1
)
SELECT unitid, loaded.file_name, loaded.year AS loaded_year, newest.year AS newest_year,
    loaded.stabbr AS loaded_state, newest.stabbr AS newest_state,
    loaded.ccbasic AS loaded_class, newest.ccbasic AS newest_class
FROM directory_entries AS loaded JOIN newest USING (unitid)
WHERE loaded.wins AND loaded.year < newest.year
