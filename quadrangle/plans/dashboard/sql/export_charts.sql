WITH labelled AS (
    SELECT *,
        CASE if(chart = 'trend', choice, chart)
            WHEN 'avg_tuition_in' THEN 'Average In-State Tuition and Fees ($)'
            WHEN 'avg_tuition_out' THEN 'Average Out-of-State Tuition and Fees ($)'
            WHEN 'avg_repayment_rate' THEN 'Average 3 Year Loan Repayment Rate'
            ELSE upper(chart) || ' Score'
        END AS axis_title
    FROM chart_points
    QUALIFY count(value) OVER (PARTITION BY chart, choice) > 0
)
SELECT chart, if(chart = 'trend', axis_title, choice) AS choice, line, year,
    if(
        chart = 'trend',
        axis_title || ' Over Time by Carnegie Classification Score',
        'Average ' || axis_title || ' Trends Over Time in ' || labelled.choice
    ) AS title,
    axis_title, value
FROM labelled
