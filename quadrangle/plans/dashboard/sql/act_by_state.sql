SELECT state, round(avg(COLUMNS('^act'))), year
FROM (
    SELECT state, year, actcm25 AS act_25th_pct, actcmmid AS act_50th_pct, actcm75 AS act_75th_pct,
        acten25 AS act_english_25th_pct, actenmid AS act_english_50th_pct,
        acten75 AS act_english_75th_pct, actmt25 AS act_math_25th_pct,
        actmtmid AS act_math_50th_pct, actmt75 AS act_math_75th_pct
    FROM institution_admissions JOIN directory USING (unitid)
)
GROUP BY state, year
ORDER BY year, state NULLS LAST
