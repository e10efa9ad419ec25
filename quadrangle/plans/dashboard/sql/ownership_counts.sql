-- Institutions per ownership code, state and year.
SELECT control,
    CASE control WHEN 1 THEN 'Public' WHEN 2 THEN 'Private / Nonprofit' WHEN 3 THEN 'Proprietary'
        ELSE control::VARCHAR
    END AS institution_type,
    state, count(*) AS institutions, year
FROM institution_scorecard_info JOIN directory USING (unitid)
WHERE control IS NOT NULL AND state IS NOT NULL
GROUP BY control, state, year
