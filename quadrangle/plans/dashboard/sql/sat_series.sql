SELECT year, state, metric, value
FROM sat_by_state UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^sat')))
