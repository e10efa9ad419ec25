SELECT unitid, year, count(*) AS row_count, count(DISTINCT file_name) AS files,
    count(DISTINCT cells) AS versions, max(load_seq) AS last_load_seq
FROM (
    SELECT unitid, year, file_name, load_seq,
        [*COLUMNS(* EXCLUDE (load_seq, file_name, received_at, unitid, row_no, year))] AS cells
    FROM scorecard_rows
)
WHERE unitid IS NOT NULL AND year IS NOT NULL
GROUP BY unitid, year
HAVING count(*) > 1
