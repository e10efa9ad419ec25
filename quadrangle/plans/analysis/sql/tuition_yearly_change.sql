WITH pairs AS (
    SELECT unitid, year, carnegie_class, lag(year) OVER earlier AS previous_year,
        lag(tuitionfee_in) OVER earlier AS previous_tuition, tuitionfee_in AS tuition
    FROM financial_facts
    WHERE tuitionfee_in > 0
    WINDOW earlier AS (PARTITION BY unitid ORDER BY year)
), factors AS (
    SELECT *, pow(tuition::DOUBLE / previous_tuition, 1 / (year - previous_year)::DOUBLE)
        AS yearly_factor
    FROM pairs
    WHERE previous_year IS NOT NULL
)
SELECT *, avg(yearly_factor) OVER (PARTITION BY year, carnegie_class) AS class_factor FROM factors
