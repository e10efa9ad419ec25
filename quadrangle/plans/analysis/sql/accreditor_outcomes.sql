WITH sums AS (
    SELECT accredagency, year, count(*) AS institutions,
        count(*) FILTER (control = 3) AS proprietary, count(DISTINCT state) AS states,
        sum((100 * tuitionfee_in)::BIGINT) AS cents, count(tuitionfee_in) AS n,
        avg(cdr3) AS avg_default_rate, avg(c150_4) AS avg_completion_rate
    FROM institution_scorecard_info
    JOIN directory USING (unitid)
    LEFT JOIN institution_financial USING (unitid, year)
    LEFT JOIN institution_completion USING (unitid, year)
    GROUP BY accredagency, year
)
SELECT accredagency, year, institutions, proprietary, states,
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100)::DECIMAL(10, 2) AS avg_tuition_in,
    avg_default_rate, avg_completion_rate
FROM sums
