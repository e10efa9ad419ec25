-- Yearly means by state and class, by each, and in total. Money is rounded in whole cents, since
-- an average would be a double.
WITH sums AS (
    SELECT year, state, carnegie_class,
        ['state_class', 'state', 'class', 'total'][grouping(state, carnegie_class) + 1] AS level,
        count(*) AS institutions,
        1 - round(avg(cdr3)::DECIMAL(38, 15), 2)::DOUBLE AS avg_repayment_rate,
        median(tuitionfee_in::DOUBLE) AS median_tuition_in,
        sum((100 * tuitionfee_in)::BIGINT) AS cents_in, count(tuitionfee_in) AS n_in,
        sum((100 * tuitionfee_out)::BIGINT) AS cents_out, count(tuitionfee_out) AS n_out
    FROM financial_facts
    GROUP BY year, CUBE (state, carnegie_class)
)
SELECT *,
    sign(cents_in) * ((2 * abs(cents_in) + n_in) // (2 * n_in)) / 100 AS avg_tuition_in,
    sign(cents_out) * ((2 * abs(cents_out) + n_out) // (2 * n_out)) / 100 AS avg_tuition_out
FROM sums
