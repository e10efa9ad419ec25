WITH cells AS (
    SELECT year, column_name, cell, count(*) AS n
    FROM (SELECT * EXCLUDE (load_seq, file_name, received_at, unitid, row_no) FROM scorecard_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (year))))
    GROUP BY ALL
), classified AS (
    SELECT *, regexp_full_match(cell, number_pattern) AS is_number
    FROM cells JOIN cell_syntax ON true
)
SELECT year, column_name, sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS missing_cells,
    sum(if(is_number, n, 0))::BIGINT AS number_cells,
    sum(if(NOT is_number, n, 0))::BIGINT AS other_cells,
    count(*) FILTER (NOT is_number) AS distinct_other,
    min(try_cast(cell AS DOUBLE)) FILTER (is_number) AS min_number,
    max(try_cast(cell AS DOUBLE)) FILTER (is_number) AS max_number
FROM classified
GROUP BY year, column_name
