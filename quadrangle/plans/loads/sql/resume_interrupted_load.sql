SELECT unitid, year, COLUMNS('^(adm_rate|sat|act)')
FROM merged_facts
WHERE table_name = 'institution_admissions'
