-- with: archived_scorecard_rows AS scorecard_rows
SELECT unitid, year, coalesce(COLUMNS('^in_'), false),
    COLUMNS(lambda name: name NOT IN ('unitid', 'year') AND NOT starts_with(name, 'in_'))
FROM (
    SELECT *
    FROM (
        SELECT unitid, year, true AS in_info, accredagency, preddeg, highdeg, control, region
        FROM merged_facts WHERE table_name = 'institution_scorecard_info'
    ) FULL JOIN (
        SELECT unitid, year, true AS in_financial, COLUMNS('^(tuit|avgfacsal|cdr)')
        FROM merged_facts WHERE table_name = 'institution_financial'
    ) USING (unitid, year) FULL JOIN (
        SELECT unitid, year, true AS in_admissions, COLUMNS('^(adm_rate|sat|act)')
        FROM merged_facts WHERE table_name = 'institution_admissions'
    ) USING (unitid, year) FULL JOIN (
        SELECT unitid, year, true AS in_completion, COLUMNS('^c150')
        FROM merged_facts WHERE table_name = 'institution_completion'
    ) USING (unitid, year)
)
