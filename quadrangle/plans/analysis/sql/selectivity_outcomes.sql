WITH banded AS (
    SELECT *,
        1 + 10 * (rank() OVER (in_year ORDER BY adm_rate) - 1) // count(*) OVER in_year AS band
    FROM institution_admissions
    WHERE adm_rate IS NOT NULL
    WINDOW in_year AS (PARTITION BY year)
)
SELECT year, band::INT AS band, count(*) AS institutions,
    min(adm_rate) AS min_adm_rate, max(adm_rate) AS max_adm_rate, avg(sat_avg) AS avg_sat,
    avg(tuitionfee_in::DOUBLE) AS avg_tuition_in, avg(cdr3) AS avg_default_rate,
    avg(c150_4) AS avg_completion_rate
FROM banded
LEFT JOIN institution_financial USING (unitid, year)
LEFT JOIN institution_completion USING (unitid, year)
GROUP BY year, band
