SELECT *
FROM chart_points
QUALIFY choice = if(chart = 'trend', 'avg_tuition_in', min(choice) OVER (PARTITION BY chart))
