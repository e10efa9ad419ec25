WITH selected AS (
    SELECT min(year) AS year FROM tuition_by_state_and_class
), lists AS (
    SELECT 'best_repayment' AS report, * FROM best_repayment
    UNION ALL SELECT 'worst_repayment', * FROM worst_repayment
), completion AS (
    SELECT *, row_number() OVER (ORDER BY state NULLS LAST) AS row_no
    FROM completion_by_state JOIN selected USING (year)
), lines(report, row_no, year, texts, numbers) AS (
    SELECT 'institution_counts', row_number() OVER (ORDER BY state, control), year,
        MAP {'Institution Type': institution_type, 'State Abbreviation': state},
        MAP {'Number of Institutions': institutions::DOUBLE}
    FROM ownership_counts JOIN selected USING (year)
    UNION ALL
    SELECT 'tuition_by_state_and_class', row_number() OVER (ORDER BY state, carnegie_class), year,
        MAP {'Carnegie Classification': carnegie_class, 'State Abbreviation': state},
        MAP {
            'Average In-State Tuition and Fees ($)': avg_tuition_in,
            'Average Out-of-State Tuition and Fees ($)': avg_tuition_out
        }
    FROM tuition_by_state_and_class JOIN selected USING (year)
    UNION ALL
    SELECT report, rank, year, MAP {'Institution Name': institution_name},
        MAP {'3 Year Loan Repayment Rate': repayment_rate}
    FROM lists JOIN selected USING (year)
), cells(report, row_no, label, year, text_value, number_value) AS (
    SELECT report, row_no, unnest(map_keys(texts)), year, unnest(map_values(texts)), NULL FROM lines
    UNION ALL
    SELECT report, row_no, unnest(map_keys(numbers)), year, NULL, unnest(map_values(numbers))
    FROM lines
    UNION ALL
    SELECT 'completion_by_state', row_no, 'state', year, state, NULL FROM completion
    UNION ALL
    SELECT 'completion_by_state', row_no, label, year, NULL, value
    FROM completion UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('rate')))
)
SELECT * REPLACE (row_no::INT AS row_no) FROM cells
