SELECT unitid, year, institution_name AS instnm, state AS stabbr, carnegie_class AS ccbasic,
    CASE control WHEN 1 THEN 'Public' WHEN 2 THEN 'Private / Nonprofit' WHEN 3 THEN 'Proprietary'
        ELSE control::VARCHAR
    END AS institution_type,
    accredagency, preddeg, tuitionfee_in, tuitionfee_out, avgfacsal,
    1 - cdr3::VARCHAR::DOUBLE AS repayment_rate, adm_rate, sat_avg, actcmmid, c150_4
FROM institution_scorecard_info
FULL JOIN institution_financial USING (unitid, year)
FULL JOIN institution_admissions USING (unitid, year)
FULL JOIN institution_completion USING (unitid, year)
JOIN directory USING (unitid)
