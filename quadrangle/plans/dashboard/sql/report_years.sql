SELECT year, (row_number() OVER (ORDER BY year))::INT AS position
FROM (SELECT DISTINCT year FROM tuition_by_state_and_class)
