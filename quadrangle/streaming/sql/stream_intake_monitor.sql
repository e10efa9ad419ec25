SELECT received_at::DATE AS received_day, file_name, count(*) AS rows_read,
    count(*) FILTER (NOT listed) AS rows_dropped,
    count(*) FILTER (listed AND NOT clean) AS rows_faulty,
    count(*) FILTER (listed AND clean) AS rows_clean
FROM (
    SELECT load_seq, received_at, file_name, listed, bool_and(valid) AS clean
    FROM judged_rows
    WHERE table_name <> 'institution_ipeds_info'
    GROUP BY ALL
)
GROUP BY ALL
