-- The completion rows after the staged scorecard rows are loaded, with their institution's state.
SELECT state, year, COLUMNS('^c150'), load_seq
FROM merged_facts JOIN directory USING (unitid)
WHERE table_name = 'institution_completion'
