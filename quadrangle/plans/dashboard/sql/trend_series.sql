SELECT year, carnegie_class, metric, value
FROM tuition_repayment_trend UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^avg')))
