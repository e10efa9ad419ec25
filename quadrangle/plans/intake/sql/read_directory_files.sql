SELECT * EXCLUDE (load_seq) FROM archived_directory_rows
