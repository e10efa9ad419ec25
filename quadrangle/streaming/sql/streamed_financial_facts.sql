-- The financial rows after the scorecard stream, with their institution's state and class.
SELECT * FROM stream_scorecard_load JOIN directory USING (unitid)
