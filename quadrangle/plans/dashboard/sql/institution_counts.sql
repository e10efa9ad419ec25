SELECT * EXCLUDE (control) FROM ownership_counts ORDER BY year, state, control
