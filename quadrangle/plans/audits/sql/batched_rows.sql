-- The rows that reach a table's batches of 500, and the outcome of each.
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY table_name, file_name ORDER BY load_seq) - 1) // 500
        AS batch_no
    FROM judged_rows
    WHERE year IS NOT NULL AND (listed OR table_name = 'institution_ipeds_info')
)
SELECT *,
    CASE count(*) FILTER (NOT valid) OVER so_far
        WHEN 0 THEN 'committed' WHEN 1 THEN if(valid, 'skipped', 'culprit') ELSE 'skipped'
    END AS outcome
FROM numbered
WINDOW so_far AS (PARTITION BY table_name, file_name, batch_no ORDER BY load_seq)
