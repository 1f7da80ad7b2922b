-- Pages still to fetch: every page up to each cell's last fetched one, and the one after it, tested by itself.
WITH p AS (
    SELECT bbox AS label, "offset" AS o,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: regexp_matches(l, '\S')) AS lines
    FROM api_pages
), f AS (
    SELECT label, o, len(lines) - 1 AS n,
           len(lines) >= 1
           AND lines[1] = 'lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid'
           AND len(list_filter(lines[2:], lambda l: len(string_split(l, ',')) <> 17 OR len(list_filter(range(1, 18), lambda i:
                   i <> 11 AND string_split(l, ',')[i] <> '' AND CASE
                       WHEN i <= 2 THEN TRY_CAST(string_split(l, ',')[i] AS DOUBLE) IS NULL
                       WHEN i = 6 THEN TRY_CAST(string_split(l, ',')[i] AS BIGINT) IS NULL
                       ELSE TRY_CAST(string_split(l, ',')[i] AS INTEGER) IS NULL END)) > 0)) = 0 AS good
    FROM p WHERE o >= 0 AND o % 50 = 0
), r AS (
    SELECT *, CAST(ceil((CAST(xmax AS DECIMAL(24, 10)) - CAST(xmin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS nx,
           CAST(ceil((CAST(ymax AS DECIMAL(24, 10)) - CAST(ymin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS ny
    FROM study_regions WHERE region_id = 1
), cells AS (
    SELECT printf('%.5f,%.5f,%.5f,%.5f', ymin + iy * 0.01, xmin + ix * 0.01,
                  least(ymin + iy * 0.01 + 0.01, ymax), least(xmin + ix * 0.01 + 0.01, xmax)) AS label
    FROM r, range(0, r.nx) AS x(ix), range(0, r.ny) AS y(iy)
    UNION SELECT bbox FROM api_pages
), ends AS (
    SELECT label, max(o) AS last FROM f GROUP BY label
), due AS (
    SELECT label, last, unnest(range(0, last + 51, 50)) AS o FROM ends
)
SELECT label, CAST(0 AS BIGINT) AS "offset", 'new' AS reason FROM cells WHERE label NOT IN (SELECT label FROM ends)
UNION ALL
SELECT label, CAST(o AS BIGINT), CASE WHEN o > last THEN 'next' ELSE 'retry' END FROM due
WHERE CASE WHEN o > last THEN EXISTS (SELECT 1 FROM f WHERE f.label = due.label AND f.o = last AND good AND n >= 50)
           ELSE NOT EXISTS (SELECT 1 FROM f WHERE f.label = due.label AND f.o = due.o AND good AND (n >= 50 OR f.o = last)) END
