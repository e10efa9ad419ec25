-- Per fact table, institution and year, the last valid scorecard row in its stored types.
SELECT table_name, unitid, year, load_seq, listed, accredagency, preddeg, highdeg,
    try_cast(try_cast(control AS DECIMAL(19)) AS SMALLINT) AS control, region,
    try_cast(COLUMNS('^(tuit|avgfacsal)') AS DECIMAL(10, 2)),
    try_cast(COLUMNS('^(cdr|adm_rate|sat|act|c150)') AS FLOAT)
FROM judged_rows
WHERE wins AND table_name <> 'institution_ipeds_info'
