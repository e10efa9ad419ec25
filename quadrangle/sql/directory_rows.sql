-- The staged directory rows with their position and file year, missing cells made null.
SELECT load_seq, file_name, received_at, unitid,
    row_number() OVER (PARTITION BY file_name ORDER BY load_seq) - 1 AS row_no,
    try_cast(regexp_extract(file_name, '(?s)([0-9]{4}).{4}$', 1) AS SMALLINT) AS year,
    list_filter(
        [COLUMNS(feed.* EXCLUDE (load_seq, file_name, received_at, unitid, newid))],
        lambda cell: cell NOT IN markers
    )[1]
FROM directory_feed AS feed JOIN cell_syntax ON true
