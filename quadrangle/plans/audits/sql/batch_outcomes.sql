SELECT load_seq, file_name, unitid, batch_no,
    first(outcome) FILTER (table_name = 'institution_scorecard_info') AS info_outcome,
    first(outcome) FILTER (table_name = 'institution_financial') AS financial_outcome,
    first(outcome) FILTER (table_name = 'institution_admissions') AS admissions_outcome,
    first(outcome) FILTER (table_name = 'institution_completion') AS completion_outcome
FROM batched_rows
WHERE table_name <> 'institution_ipeds_info'
GROUP BY ALL
