-- The financial rows under the state and class that their institution had in that year.
WITH entries AS (
    SELECT unitid, year AS since, load_seq, stabbr AS state, ccbasic AS carnegie_class
    FROM directory_entries
    UNION ALL
    SELECT unitid, -32768, NULL, state, carnegie_class FROM directory
)
SELECT *
FROM institution_financial JOIN entries USING (unitid)
WHERE since <= year
QUALIFY row_number() OVER (PARTITION BY unitid, year ORDER BY since DESC, load_seq DESC) = 1
