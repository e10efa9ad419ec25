-- The data records of the accepted files, numbered within their file.
SELECT *, row_number() OVER (PARTITION BY feed, file_name ORDER BY load_seq) - 1 AS row_no
FROM archived_records
SEMI JOIN (FROM check_delivered_files WHERE status = 'ok') USING (feed, file_name)
WHERE NOT is_header AND record <> ''
