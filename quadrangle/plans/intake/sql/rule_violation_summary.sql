SELECT table_name, column_name, rule, count(*) AS violations,
    count(DISTINCT unitid) AS institutions, count(DISTINCT file_name) AS files,
    min(load_seq) AS first_load_seq
FROM broken_rules JOIN incoming_rows USING (table_name, load_seq)
GROUP BY ALL
