-- Every archived CSV record, split into cells, beside its file's header and year.
WITH decoded AS (
    SELECT 'directory' AS feed, load_seq, file_name,
        try_cast(regexp_extract(file_name, '(?s)([0-9]{4}).{4}$', 1) AS SMALLINT) AS year,
        array_to_string(list_transform(
            regexp_extract_all(regexp_replace(hex(raw), '^EFBBBF', ''), '..'),
            lambda byte: chr(('0x' || byte)::INT)
        ), '') AS text
    FROM directory_csv
    UNION ALL
    SELECT 'scorecard', load_seq, file_name,
        try_cast(regexp_extract(file_name, '(?s)([0-9]{4}).{10}$', 1) AS SMALLINT) + 1,
        decode(unhex(regexp_replace(hex(raw), '^EFBBBF', '')))
    FROM scorecard_csv
), split AS (
    SELECT * EXCLUDE (text), regexp_replace(text, '\r?\n$', '') AS record,
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        ) AS cells
    FROM decoded
)
SELECT *, first(cells) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM split
WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY load_seq)
