-- The financial rows that reports read, with their institution's name, state and class.
SELECT * FROM institution_financial JOIN directory USING (unitid)
