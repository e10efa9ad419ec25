-- with: financial_facts_as_of_year AS financial_facts
SELECT carnegie_class, state, year, institutions, avg_tuition_in, avg_tuition_out
FROM financial_means
WHERE carnegie_class IS NOT NULL AND state IS NOT NULL AND n_in > 0 AND n_out > 0
