SELECT * EXCLUDE (load_seq) FROM archived_scorecard_rows
