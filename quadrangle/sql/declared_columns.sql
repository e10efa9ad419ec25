-- Every stored column in table order, with its type and rules.
WITH runs(table_name, run, names, data_type, required, max_length, low, high, allowed) AS (
    VALUES
    ('institution_ipeds_info', 1, 'unitid', 'bigint', true, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 2, 'instnm', 'string', true, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 3, 'addr city', 'string', false, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 4, 'stabbr', 'string', false, 2, NULL, NULL, NULL),
    ('institution_ipeds_info', 5, 'zip', 'string', false, 10, NULL, NULL, NULL),
    ('institution_ipeds_info', 6, 'fips countycd', 'string', false, 5, NULL, NULL, NULL),
    ('institution_ipeds_info', 7, 'countynm', 'string', false, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 8, 'cbsa', 'string', false, 5, NULL, NULL, NULL),
    ('institution_ipeds_info', 9, 'cbsatype', 'smallint', false, NULL, NULL, NULL, [1, 2, -2]),
    ('institution_ipeds_info', 10, 'csa', 'string', false, 3, NULL, NULL, NULL),
    ('institution_ipeds_info', 11, 'latitude longitud', 'float', false, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 12, 'ccbasic', 'string', false, NULL, NULL, NULL, NULL),
    ('institution_ipeds_info', 13, 'year', 'smallint', false, NULL, 1980, 2100, NULL),
    ('institution_scorecard_info', 3, 'accredagency preddeg highdeg',
        'string', false, NULL, NULL, NULL, NULL),
    ('institution_scorecard_info', 4, 'control', 'smallint', false, NULL, NULL, NULL, [1, 2, 3]),
    ('institution_scorecard_info', 5, 'region', 'string', false, NULL, NULL, NULL, NULL),
    ('institution_financial', 3, 'tuitionfee_in tuitionfee_out tuitionfee_prog tuitfte avgfacsal',
        'decimal(10,2)', false, NULL, NULL, NULL, NULL),
    ('institution_financial', 4, 'cdr2 cdr3', 'float', false, NULL, 0, 1, NULL),
    ('institution_admissions', 3, 'adm_rate', 'float', false, NULL, 0, 1, NULL),
    ('institution_admissions', 4, 'satvr25 satvr75 satmt25 satmt75 satvrmid satmtmid',
        'float', false, NULL, 200, 800, NULL),
    ('institution_admissions', 5,
        'actcm25 actcm75 acten25 acten75 actmt25 actmt75 actcmmid actenmid actmtmid',
        'float', false, NULL, 1, 36, NULL),
    ('institution_admissions', 6, 'sat_avg', 'float', false, NULL, 200, 2400, NULL),
    ('institution_completion', 3, 'c150_4 c150_4_white c150_4_black c150_4_hisp c150_4_asian',
        'float', false, NULL, NULL, NULL, NULL),
    ('institution_completion', 4, 'c150_4_aian c150_4_nhpi c150_4_2mor c150_4_nra c150_4_unkn',
        'float', false, NULL, NULL, NULL, NULL)
), facts AS (
    SELECT DISTINCT table_name FROM runs WHERE table_name <> 'institution_ipeds_info'
), all_runs AS (
    SELECT * FROM runs
    UNION ALL SELECT table_name, 1, 'unitid', 'bigint', true, NULL, NULL, NULL, NULL FROM facts
    UNION ALL SELECT table_name, 2, 'year', 'smallint', true, NULL, 1980, 2100, NULL FROM facts
)
SELECT * EXCLUDE (run, names, place),
    (row_number() OVER (PARTITION BY table_name ORDER BY run, place))::INT AS position
FROM all_runs, unnest(string_split(names, ' ')) WITH ORDINALITY AS named(column_name, place)
