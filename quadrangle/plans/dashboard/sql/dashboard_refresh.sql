SELECT 'institution_counts' AS report, year, state, institution_type AS item,
    'institutions' AS metric, institutions::DOUBLE AS value
FROM institution_counts
UNION ALL
SELECT 'tuition_by_state_and_class', year, state, carnegie_class, metric, value
FROM tuition_by_state_and_class UNPIVOT (value FOR metric IN (avg_tuition_in, avg_tuition_out))
UNION ALL
SELECT 'best_repayment', year, NULL, unitid::VARCHAR, 'repayment_rate', repayment_rate
FROM best_repayment
UNION ALL
SELECT 'worst_repayment', year, NULL, unitid::VARCHAR, 'repayment_rate', repayment_rate
FROM worst_repayment
UNION ALL
SELECT 'tuition_repayment_trend', year, NULL, carnegie_class, metric, value FROM trend_series
UNION ALL
SELECT 'completion_by_state', year, state, NULL, metric, value
FROM completion_by_state UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('rate')))
UNION ALL SELECT 'sat_by_state', year, state, NULL, metric, value FROM sat_series
UNION ALL SELECT 'act_by_state', year, state, NULL, metric, value FROM act_series
