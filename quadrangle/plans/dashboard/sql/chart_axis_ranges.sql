SELECT chart, choice, count(value) AS points, count(value) > 0 AS has_values,
    min(value) AS y_min, max(value) AS y_max
FROM chart_points
GROUP BY chart, choice
