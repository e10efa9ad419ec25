SELECT table_name, load_seq, file_name, row_no, unitid, violations
FROM judged_rows
WHERE table_name <> 'institution_ipeds_info' AND listed AND NOT valid
