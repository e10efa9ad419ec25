SELECT year, state, metric, value
FROM act_by_state UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^act')))
