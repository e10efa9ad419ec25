SELECT unitid, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
    unitid IN (SELECT unitid FROM directory_entries) AS pending
FROM scorecard_rows ANTI JOIN directory USING (unitid)
WHERE unitid IS NOT NULL
GROUP BY unitid
