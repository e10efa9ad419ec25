SELECT unitid, year, instnm, COLUMNS('^(tuit|avgfacsal|cdr)')
FROM winning_facts JOIN (SELECT unitid, instnm FROM merged_directory) USING (unitid)
WHERE table_name = 'institution_financial' AND NOT listed
