SELECT unitid, year, state, carnegie_class, 1 - cdr3::VARCHAR::DOUBLE AS repayment_rate,
    rank() OVER (overall ORDER BY cdr3) AS overall_rank, count(*) OVER overall AS overall_peers,
    rank() OVER (in_state ORDER BY cdr3) AS state_rank, count(*) OVER in_state AS state_peers,
    rank() OVER (in_class ORDER BY cdr3) AS class_rank, count(*) OVER in_class AS class_peers
FROM financial_facts
WHERE cdr3 IS NOT NULL
WINDOW overall AS (PARTITION BY year), in_state AS (PARTITION BY year, state),
    in_class AS (PARTITION BY year, carnegie_class)
