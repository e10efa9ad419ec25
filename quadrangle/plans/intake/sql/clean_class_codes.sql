WITH codes AS (
    SELECT ccbasic AS raw_code, try_cast(ccbasic AS DOUBLE) AS number, count(*) AS row_count
    FROM directory_feed
    GROUP BY ccbasic
)
SELECT raw_code,
    CASE WHEN raw_code IS NULL OR raw_code IN markers THEN 'missing'
        WHEN NOT regexp_full_match(raw_code, number_pattern) THEN 'not_a_number'
        WHEN number BETWEEN 0 AND 33 THEN 'kept' ELSE 'out_of_range'
    END AS outcome,
    if(outcome = 'kept', try_cast(trunc(number) AS INT)::VARCHAR, NULL) AS carnegie_class,
    row_count
FROM codes JOIN cell_syntax ON true
