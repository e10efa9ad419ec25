SELECT unitid, year, COLUMNS('^c150'), load_seq IS NOT NULL AS reloaded
FROM merged_facts
WHERE table_name = 'institution_completion' AND year IN (SELECT year FROM institution_completion)
