-- The cells of the data records by column name, but for overlong records.
WITH bound AS (
    SELECT feed, load_seq, file_name, row_no, year, column_name,
        cells[list_position(header, upper(column_name))] AS cell
    FROM archived_data_records, (SELECT DISTINCT column_name FROM declared_columns)
    WHERE len(cells) <= len(header)
)
SELECT bound.* REPLACE (if(cell IN markers, NULL, cell) AS cell) FROM bound JOIN cell_syntax ON true
