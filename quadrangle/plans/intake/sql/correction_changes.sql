SELECT table_name, unitid, year, column_name,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' ELSE 'revised'
    END AS change,
    if(data_type = 'float', old_value::FLOAT, old_value::DOUBLE) AS old_value,
    if(data_type = 'float', new_value::FLOAT, new_value::DOUBLE) AS new_value,
    load_seq
FROM figure_changes
WHERE table_name <> 'institution_scorecard_info'
