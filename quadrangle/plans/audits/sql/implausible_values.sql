WITH cells AS (
    FROM (
        SELECT table_name, unitid, year,
            COLUMNS('^(tuit|avgfacsal|c150|sat|act|latitude|longitud)')::DOUBLE
        FROM stored_rows
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, unitid, year))))
), uppers AS (
    SELECT unitid, year, replace(column_name, '75', '25') AS column_name, value AS upper_value
    FROM cells
    WHERE column_name LIKE '%75'
)
SELECT table_name, unitid, year, column_name,
    CASE WHEN table_name = 'institution_financial' AND value < 0 THEN 'negative_money'
        WHEN column_name LIKE 'c150%' AND value NOT BETWEEN 0 AND 1 THEN 'rate_out_of_range'
        WHEN value > upper_value THEN 'percentiles_reversed'
        WHEN column_name = 'latitude' AND abs(value) > 90 THEN 'off_the_globe'
        WHEN column_name = 'longitud' AND abs(value) > 180 THEN 'off_the_globe'
    END AS finding,
    value
FROM cells LEFT JOIN uppers USING (unitid, year, column_name)
WHERE finding IS NOT NULL
