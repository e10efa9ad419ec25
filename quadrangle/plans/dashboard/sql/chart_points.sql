-- Every point of every chart.
SELECT 'trend' AS chart, metric AS choice, carnegie_class AS line, year, value FROM trend_series
UNION ALL SELECT 'sat', state, metric, year, value FROM sat_series
UNION ALL SELECT 'act', state, metric, year, value FROM act_series
