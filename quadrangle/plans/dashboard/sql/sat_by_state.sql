SELECT state, round(avg(COLUMNS('^sat'))), year
FROM (
    SELECT state, year, sat_avg,
        satvr25 AS sat_verbal_25th_pct, satvrmid AS sat_verbal_50th_pct,
        satvr75 AS sat_verbal_75th_pct, satmt25 AS sat_math_25th_pct,
        satmtmid AS sat_math_50th_pct, satmt75 AS sat_math_75th_pct
    FROM institution_admissions JOIN directory USING (unitid)
)
GROUP BY state, year
ORDER BY year, state NULLS LAST
