SELECT state, year, name[8:] AS student_group, count(*) AS institutions,
    count(*) FILTER (rate < c150_4) AS institutions_below,
    avg(rate) AS avg_group_rate, avg(c150_4) AS avg_overall_rate,
    avg(rate::DOUBLE - c150_4::DOUBLE) AS avg_gap
FROM completion_facts UNPIVOT (rate FOR name IN (COLUMNS('^c150_4_')))
WHERE c150_4 IS NOT NULL
GROUP BY ALL
