SELECT unitid, year, if(bool_or(outcome = 'committed'), 'stale', 'lost') AS effect,
    max(load_seq) AS wanted_load_seq,
    max(load_seq) FILTER (outcome = 'committed') AS committed_load_seq
FROM batched_rows
WHERE table_name = 'institution_financial' AND valid
GROUP BY unitid, year
HAVING wanted_load_seq IS DISTINCT FROM committed_load_seq
