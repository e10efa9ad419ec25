SELECT selector,
    (row_number() OVER (PARTITION BY selector ORDER BY choice NULLS LAST))::INT AS position, choice
FROM (
    SELECT 'carnegie_class' AS selector, carnegie_class AS choice FROM financial_facts
    UNION
    SELECT 'state', state FROM institution_admissions JOIN directory USING (unitid)
)
