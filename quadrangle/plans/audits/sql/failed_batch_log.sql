SELECT file_name, min(row_no) AS batch_start, max(row_no) + 1 AS batch_end,
    first(row_no) FILTER (outcome = 'culprit') AS culprit_row_no,
    first(unitid) FILTER (outcome = 'culprit') AS culprit_unitid,
    count(*) FILTER (outcome = 'skipped' AND valid) AS valid_rows_lost,
    count(*) FILTER (outcome = 'skipped' AND NOT valid) AS invalid_rows_unseen
FROM batched_rows
WHERE table_name = 'institution_ipeds_info'
GROUP BY file_name, batch_no
HAVING NOT bool_and(valid)
