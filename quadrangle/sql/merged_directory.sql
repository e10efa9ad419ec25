-- The directory after the winning entries have replaced or joined the stored rows.
SELECT * EXCLUDE (load_seq, file_name, wins) FROM directory_entries WHERE wins
UNION ALL
SELECT * FROM institution_ipeds_info ANTI JOIN directory_entries USING (unitid)
