-- The rows of the four fact tables after a load. Those that it wrote have a load_seq.
SELECT * FROM winning_facts WHERE listed
UNION ALL BY NAME
SELECT *
FROM stored_rows ANTI JOIN (FROM winning_facts WHERE listed) USING (table_name, unitid, year)
WHERE table_name <> 'institution_ipeds_info'
