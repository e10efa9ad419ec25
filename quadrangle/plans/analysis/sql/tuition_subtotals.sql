SELECT year, level, state, carnegie_class, institutions,
    avg_tuition_in, avg_tuition_out, median_tuition_in
FROM financial_means
