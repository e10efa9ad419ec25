-- Each delivered row's verdict per table. It wins if it is the last valid row of its key.
WITH verdicts AS (
    SELECT table_name, load_seq,
        array_to_string(list_sort(list(column_name || ':' || rule)), ',') AS violations
    FROM broken_rules
    GROUP BY ALL
), judged AS (
    SELECT * REPLACE (try_cast(try_cast(unitid AS DECIMAL(19)) AS BIGINT) AS unitid),
        violations IS NULL AS valid
    FROM incoming_rows LEFT JOIN verdicts USING (table_name, load_seq)
)
SELECT *,
    coalesce(unitid IN (SELECT unitid FROM institution_ipeds_info), false) AS listed,
    valid AND load_seq = max(load_seq) OVER (
        PARTITION BY table_name, valid, unitid, if(table_name = 'institution_ipeds_info', 0, year)
    ) AS wins
FROM judged
