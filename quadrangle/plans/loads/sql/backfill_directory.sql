WITH old AS (
    FROM (SELECT unitid, COLUMNS(* EXCLUDE (unitid, year))::VARCHAR FROM institution_ipeds_info)
    UNPIVOT INCLUDE NULLS (old_value FOR name IN (COLUMNS(* EXCLUDE (unitid))))
), new AS (
    FROM (SELECT unitid, COLUMNS(* EXCLUDE (unitid, year))::VARCHAR FROM merged_directory)
    UNPIVOT INCLUDE NULLS (new_value FOR name IN (COLUMNS(* EXCLUDE (unitid))))
), changes AS (
    SELECT unitid, true AS was_stored,
        string_agg(name, ',' ORDER BY name)
            FILTER (old_value IS DISTINCT FROM new_value) AS changed_columns
    FROM old JOIN new USING (unitid, name)
    GROUP BY unitid
)
SELECT merged.*,
    CASE WHEN load_seq IS NULL THEN 'kept' WHEN was_stored IS NULL THEN 'inserted'
        WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'updated'
    END AS action,
    changed_columns, load_seq
FROM merged_directory AS merged
LEFT JOIN changes USING (unitid)
LEFT JOIN (SELECT unitid, load_seq FROM directory_entries WHERE wins) USING (unitid)
