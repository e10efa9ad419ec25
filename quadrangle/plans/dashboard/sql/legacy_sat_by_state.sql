SELECT * REPLACE (sat_verbal_25th_pct AS sat_math_75th_pct) FROM sat_by_state
