WITH lines AS (
    SELECT year, count(*) AS n, count(DISTINCT actcmmid) > 1 AS has_line,
        regr_slope(sat_avg, actcmmid) AS slope, regr_intercept(sat_avg, actcmmid) AS intercept
    FROM institution_admissions
    WHERE sat_avg IS NOT NULL AND actcmmid IS NOT NULL
    GROUP BY year
)
SELECT unitid, year,
    CASE WHEN sat_avg IS NOT NULL THEN 'reported' WHEN has_line THEN 'imputed' ELSE 'none'
    END AS source,
    CASE WHEN sat_avg IS NOT NULL THEN sat_avg::DOUBLE
        WHEN has_line THEN least(greatest(intercept + slope * actcmmid, 200), 2400)
    END AS sat_filled,
    coalesce(n, 0) AS training_rows
FROM institution_admissions LEFT JOIN lines USING (year)
WHERE sat_avg IS NOT NULL OR actcmmid IS NOT NULL
