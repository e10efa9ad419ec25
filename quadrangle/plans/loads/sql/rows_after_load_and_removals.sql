-- How many rows each table has per year once the scorecard is loaded and the removals are made.
SELECT table_name, year::SMALLINT AS year, count(*) AS row_count
FROM (
    SELECT table_name, unitid, year FROM merged_facts
    UNION ALL SELECT 'institution_ipeds_info', unitid, year FROM institution_ipeds_info
) ANTI JOIN institution_removals USING (unitid)
GROUP BY ALL
