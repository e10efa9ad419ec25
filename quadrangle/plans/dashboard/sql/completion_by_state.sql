SELECT state, round(avg(COLUMNS('rate'))::DECIMAL(38, 15), 2)::DOUBLE, year
FROM (
    SELECT state, year,
        c150_4 AS overall_completion_rate,
        c150_4_white AS completion_rate_white,
        c150_4_black AS completion_rate_black,
        c150_4_hisp AS completion_rate_hispanic,
        c150_4_asian AS completion_rate_asian,
        c150_4_aian AS completion_rate_american_indian_alaska_native,
        c150_4_nhpi AS completion_rate_native_hawaiian_pacific_islander,
        c150_4_2mor AS completion_rate_two_or_more_races,
        c150_4_nra AS completion_rate_nonresident_alien,
        c150_4_unkn AS completion_rate_unknown
    FROM completion_facts
)
GROUP BY state, year
ORDER BY year, state NULLS LAST
