SELECT table_name, column_name, position, data_type,
    required AND column_name <> 'instnm' AS is_key, required,
    count(present) AS row_count, count(present) - count(cell) AS null_count
FROM stored_cells
GROUP BY ALL
