-- The rule, if any, that each cell of a delivered row breaks in its table.
WITH cells AS (
    FROM (SELECT load_seq, COLUMNS(* EXCLUDE (load_seq))::VARCHAR FROM incoming_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, load_seq))))
), valued AS (
    SELECT *,
        CASE
            WHEN cell NOT SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                THEN NULL
            WHEN data_type = 'float' THEN try_cast(cell AS FLOAT)::DOUBLE
            WHEN data_type = 'smallint' THEN try_cast(try_cast(cell AS DECIMAL(19)) AS SMALLINT)
            WHEN data_type = 'bigint' THEN try_cast(try_cast(cell AS DECIMAL(19)) AS BIGINT)
            ELSE try_cast(cell AS DECIMAL(10, 2))
        END AS value
    FROM cells JOIN declared_columns USING (table_name, column_name)
)
SELECT table_name, load_seq, column_name,
    CASE
        WHEN cell IS NULL THEN if(required OR column_name = 'year', 'required', NULL)
        WHEN data_type = 'string' THEN if(length(rtrim(cell, ' ')) > max_length, 'length', NULL)
        WHEN value IS NULL OR isinf(value) THEN 'type'
        WHEN data_type = 'decimal(10,2)' AND abs(value) >= 1e8 THEN 'type'
        WHEN value NOT BETWEEN low AND high THEN 'range'
        WHEN value NOT IN allowed THEN 'allowed'
    END AS rule
FROM valued
WHERE rule IS NOT NULL
