-- The valid directory rows in their stored types. ``wins`` marks each institution's last.
SELECT unitid, instnm, addr, city, stabbr[:2] AS stabbr, zip[:10] AS zip, fips[:5] AS fips,
    countycd[:5] AS countycd, countynm, cbsa[:5] AS cbsa,
    cbsatype::DECIMAL(19)::SMALLINT AS cbsatype, csa[:3] AS csa,
    latitude::FLOAT AS latitude, longitud::FLOAT AS longitud,
    CASE WHEN regexp_full_match(ccbasic, number_pattern)
              AND try_cast(ccbasic AS DOUBLE) BETWEEN 0 AND 33
        THEN trunc(try_cast(ccbasic AS DOUBLE))::INT::VARCHAR
    END AS ccbasic,
    year, load_seq, file_name, wins
FROM judged_rows JOIN cell_syntax ON true
WHERE valid AND table_name = 'institution_ipeds_info'
