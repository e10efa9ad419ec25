-- The directory that reports read.
SELECT unitid, instnm AS institution_name, stabbr AS state, ccbasic AS carnegie_class
FROM institution_ipeds_info
