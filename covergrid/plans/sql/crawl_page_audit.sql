-- Page audit written directly with list functions.
WITH p AS (
    SELECT bbox, "offset", fetched_at,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: regexp_matches(l, '\S')) AS lines
    FROM api_pages
)
SELECT bbox, "offset", fetched_at,
       CASE
           WHEN len(lines) = 0 THEN 'empty'
           WHEN lines[1] <> 'lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid' THEN 'bad_header'
           WHEN len(lines) = 1 THEN 'header_only'
           ELSE 'ok'
       END AS status,
       CAST(CASE
           WHEN len(lines) > 1 AND lines[1] = 'lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid'
           THEN len(lines) - 1 ELSE 0 END AS INTEGER) AS data_rows,
       EXISTS (SELECT 1 FROM api_pages q WHERE q.bbox = p.bbox AND q."offset" = p."offset" AND q.fetched_at < p.fetched_at) AS repeated
FROM p
