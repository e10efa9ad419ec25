-- with: reloaded_completion_facts AS completion_facts
SELECT *, year IN (SELECT year FROM completion_facts WHERE load_seq IS NOT NULL) AS refreshed
FROM completion_by_state
