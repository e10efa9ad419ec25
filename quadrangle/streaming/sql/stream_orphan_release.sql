WITH arrivals AS (
    SELECT unitid, min(received_at) AS listed_at
    FROM judged_rows
    WHERE table_name = 'institution_ipeds_info' AND valid
    GROUP BY unitid
)
SELECT load_seq, unitid, year, if(listed_at IS NULL, 'waiting', 'released') AS status,
    CASE WHEN listed_at IS NOT NULL
        THEN greatest(epoch_us(listed_at) - epoch_us(received_at), 0) // 1000000
    END AS wait_seconds
FROM scorecard_rows ANTI JOIN directory USING (unitid) LEFT JOIN arrivals USING (unitid)
WHERE unitid IS NOT NULL
