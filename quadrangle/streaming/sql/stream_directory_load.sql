SELECT * FROM merged_directory
