-- with: archived_directory_rows AS directory_rows
-- with: archived_scorecard_rows AS scorecard_rows
-- with: refreshed_financial_facts AS financial_facts
SELECT * FROM tuition_by_state_and_class
