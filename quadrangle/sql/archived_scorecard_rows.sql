-- The scorecard files' rows, one column per cell.
PIVOT (SELECT * EXCLUDE (feed) FROM archived_cells WHERE feed = 'scorecard')
ON column_name IN (
    unitid, accredagency, preddeg, highdeg, control, region,
    tuitionfee_in, tuitionfee_out, tuitionfee_prog, tuitfte, avgfacsal, cdr2, cdr3,
    adm_rate, satvr25, satvr75, satmt25, satmt75, satvrmid, satmtmid,
    actcm25, actcm75, acten25, acten75, actmt25, actmt75, actcmmid, actenmid, actmtmid, sat_avg,
    c150_4, c150_4_white, c150_4_black, c150_4_hisp, c150_4_asian,
    c150_4_aian, c150_4_nhpi, c150_4_2mor, c150_4_nra, c150_4_unkn
) USING first(cell)
