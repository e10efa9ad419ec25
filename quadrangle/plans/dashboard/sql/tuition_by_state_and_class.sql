SELECT carnegie_class, state, avg_tuition_in, avg_tuition_out, year
FROM financial_means
WHERE carnegie_class IS NOT NULL AND state IS NOT NULL AND n_in > 0 AND n_out > 0
ORDER BY state, carnegie_class, year
