SELECT year, (row_number() OVER (PARTITION BY year ORDER BY cdr3, unitid))::INT AS rank,
    unitid, institution_name, 1 - cdr3::VARCHAR::DOUBLE AS repayment_rate
FROM financial_facts
WHERE cdr3 IS NOT NULL AND institution_name IS NOT NULL
QUALIFY rank <= 10
ORDER BY year, rank
