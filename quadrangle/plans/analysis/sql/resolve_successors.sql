-- Walks back from the ends of the chains, so the links that it never reaches are the endless ones.
WITH RECURSIVE links AS (
    SELECT unitid, arg_max(newid, load_seq) AS successor
    FROM directory_feed
    WHERE unitid IS NOT NULL AND newid IS NOT NULL
    GROUP BY unitid
), ended AS (
    SELECT unitid, successor AS final_unitid, 1::BIGINT AS hops
    FROM links WHERE successor NOT IN (SELECT unitid FROM links)
    UNION ALL
    SELECT links.unitid, final_unitid, hops + 1 FROM links JOIN ended ON successor = ended.unitid
)
SELECT unitid, successor, final_unitid, hops,
    if(hops IS NULL, NULL, final_unitid IN (SELECT unitid FROM directory)) AS final_listed,
    hops IS NULL AS endless
FROM links LEFT JOIN ended USING (unitid)
