WITH spans AS (
    SELECT *, min(year) OVER own AS first_year, max(year) OVER own AS last_year
    FROM institution_scorecard_info JOIN directory USING (unitid)
    WINDOW own AS (PARTITION BY unitid)
), year_before AS (
    SELECT unitid, year + 1 AS year, control AS old_control, true AS stayed
    FROM institution_scorecard_info
)
SELECT state, year, count(*) AS institutions, count(*) FILTER (year = first_year) AS first_seen,
    count(stayed) AS continued, institutions - first_seen - continued AS returned,
    count(*) FILTER (control <> old_control) AS changed_control,
    count(*) FILTER (year = last_year) AS last_seen
FROM spans LEFT JOIN year_before USING (unitid, year)
GROUP BY state, year
