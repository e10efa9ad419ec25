-- The completion rows that reports read, with their institution's state.
SELECT * FROM institution_completion JOIN directory USING (unitid)
