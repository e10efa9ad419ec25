WITH moves AS (
    SELECT facts.year, directory.state AS old, merged.stabbr AS new
    FROM institution_scorecard_info AS facts
    JOIN directory USING (unitid)
    JOIN merged_directory AS merged USING (unitid)
    WHERE control IS NOT NULL
)
SELECT state, year,
    count(*) FILTER (old = state) AS count_before,
    count(*) FILTER (new = state) AS count_after,
    count(*) FILTER (old IS DISTINCT FROM state) AS moved_in,
    count(*) FILTER (new IS DISTINCT FROM state) AS moved_out
FROM moves, unnest(list_distinct([old, new])) AS states(state)
WHERE state IS NOT NULL
GROUP BY state, year
