-- with: archived_directory_rows AS directory_rows
-- with: archived_scorecard_rows AS scorecard_rows
WITH overlong AS (
    SELECT *, cells[list_position(header, 'UNITID')] AS id
    FROM archived_data_records
    WHERE len(cells) > len(header)
)
SELECT table_name, file_name, row_no, unitid, violations
FROM judged_rows
WHERE NOT valid AND (listed OR table_name = 'institution_ipeds_info')
UNION ALL
SELECT table_name, file_name, row_no,
    try_cast(try_cast(if(regexp_full_match(id, number_pattern), id, '') AS DECIMAL(19)) AS BIGINT),
    'record:overlong'
FROM overlong
JOIN cell_syntax ON true
JOIN (SELECT DISTINCT table_name FROM declared_columns)
    ON (feed = 'directory') = (table_name = 'institution_ipeds_info')
