SELECT file_name, year, count(*) AS rows_read, count(directory.unitid) AS rows_kept,
    rows_read - rows_kept AS rows_dropped
FROM scorecard_rows LEFT JOIN directory USING (unitid)
GROUP BY file_name, year
