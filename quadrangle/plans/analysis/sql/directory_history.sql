WITH yearly AS (
    SELECT *, [instnm, stabbr, ccbasic] AS entry
    FROM directory_entries
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY unitid, year)
), beginnings AS (
    SELECT * FROM yearly
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY unitid ORDER BY year)
)
SELECT unitid, (row_number() OVER by_year)::INT AS version, year AS from_year,
    lead(year) OVER by_year - 1 AS to_year, instnm, stabbr, ccbasic
FROM beginnings
WINDOW by_year AS (PARTITION BY unitid ORDER BY year)
