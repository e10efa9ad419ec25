-- with: archived_directory_rows AS directory_rows
SELECT * FROM merged_directory
