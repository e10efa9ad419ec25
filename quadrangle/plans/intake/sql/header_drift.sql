WITH pairs AS (
    SELECT feed, file_name, header,
        lag(file_name) OVER in_order AS previous_file, lag(header) OVER in_order AS previous
    FROM archived_records
    WHERE is_header
    WINDOW in_order AS (PARTITION BY feed ORDER BY load_seq)
), places AS (
    SELECT *, list_position(previous, column_name) AS old_position,
        list_position(header, column_name) AS new_position
    FROM pairs, unnest(list_distinct(previous || header)) AS names(column_name)
    WHERE previous_file IS NOT NULL
)
SELECT feed, file_name, column_name, previous_file,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed'
        ELSE 'moved'
    END AS change,
    old_position, new_position
FROM places
WHERE old_position IS DISTINCT FROM new_position
