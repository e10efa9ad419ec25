SELECT carnegie_class, year, avg_repayment_rate, avg_tuition_in, avg_tuition_out
FROM financial_means
WHERE level = 'class'
ORDER BY year, carnegie_class NULLS LAST
