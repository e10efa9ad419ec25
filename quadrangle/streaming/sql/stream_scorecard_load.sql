SELECT unitid, year, COLUMNS('^(tuit|avgfacsal|cdr)')
FROM merged_facts
WHERE table_name = 'institution_financial'
