SELECT table_name, year, state, count(*) AS row_count
FROM judged_rows
JOIN (SELECT unitid, stabbr AS state FROM directory_entries WHERE wins) USING (unitid)
WHERE wins
GROUP BY ALL
