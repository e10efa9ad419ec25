-- Each staged scorecard row twice: as delivered under an even number, and under the next odd one
-- with suppression words in its numeric cells made null.
WITH delivered AS (
    SELECT 2 * load_seq::HUGEINT AS load_seq, unitid,
        try_cast(regexp_extract(file_name, '(?s)([0-9]{4}).{10}$', 1) AS SMALLINT) + 1 AS year,
        list_filter(
            [COLUMNS(feed.* EXCLUDE (load_seq, file_name, received_at, unitid))],
            lambda cell: cell NOT IN markers
        )[1]
    FROM scorecard_feed AS feed JOIN cell_syntax ON true
)
SELECT * FROM delivered
UNION ALL BY NAME
SELECT load_seq + 1 AS load_seq, unitid, year, accredagency, preddeg, highdeg, region,
    list_filter(
        [COLUMNS('^(control|tuit|avgfacsal|cdr|adm_rate|sat|act|c150)')],
        lambda cell: cell NOT IN ('Suppressed', 'withheld')
    )[1]
FROM delivered
