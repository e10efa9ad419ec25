WITH RECURSIVE cleaned AS (
    SELECT unitid,
        nullif(
            regexp_replace(trim(lower(COLUMNS('instnm|stabbr|addr|zip')), ' '), ' +', ' ', 'g'), ''
        )
    FROM institution_ipeds_info
), links AS (
    SELECT a.unitid, b.unitid AS other FROM cleaned AS a JOIN cleaned AS b USING (instnm, stabbr)
    UNION
    SELECT a.unitid, b.unitid FROM cleaned AS a JOIN cleaned AS b USING (addr, zip)
), reached AS (
    SELECT unitid, unitid AS member FROM cleaned
    UNION
    SELECT reached.unitid, other FROM reached JOIN links ON member = links.unitid
)
SELECT unitid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY unitid
