-- The financial rows after only the committed scorecard rows are loaded.
WITH committed AS (
    SELECT unitid, year, COLUMNS('^tuitionfee')::DECIMAL(10, 2), cdr3::FLOAT AS cdr3
    FROM batched_rows
    WHERE table_name = 'institution_financial' AND outcome = 'committed'
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY unitid, year)
)
SELECT *
FROM (
    SELECT * FROM committed
    UNION ALL BY NAME SELECT * FROM institution_financial ANTI JOIN committed USING (unitid, year)
) JOIN directory USING (unitid)
