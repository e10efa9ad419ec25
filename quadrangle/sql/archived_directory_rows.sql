-- The directory files' rows, one column per cell.
PIVOT (SELECT * EXCLUDE (feed) FROM archived_cells WHERE feed = 'directory')
ON column_name IN (
    unitid, instnm, addr, city, stabbr, zip, fips, countycd, countynm, cbsa, cbsatype, csa,
    latitude, longitud, ccbasic
) USING first(cell)
