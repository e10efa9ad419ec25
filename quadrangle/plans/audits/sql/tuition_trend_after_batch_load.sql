-- with: batch_loaded_financial_facts AS financial_facts
SELECT carnegie_class, year, institutions, avg_repayment_rate, avg_tuition_in, avg_tuition_out
FROM financial_means
WHERE level = 'class'
