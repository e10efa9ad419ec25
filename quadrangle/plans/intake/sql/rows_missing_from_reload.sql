SELECT table_name, unitid, year, if(count(load_seq) = 0, 'absent', 'rejected') AS cause,
    count(load_seq) AS feed_rows
FROM stored_rows LEFT JOIN judged_rows USING (table_name, unitid, year)
WHERE table_name <> 'institution_ipeds_info' AND year IN (SELECT year FROM scorecard_rows)
GROUP BY table_name, unitid, year
HAVING count(*) FILTER (valid) = 0
