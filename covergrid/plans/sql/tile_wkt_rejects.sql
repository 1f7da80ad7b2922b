-- Reference query written without the library's expressions.
SELECT ogc_fid, quadkey,
       CASE
           WHEN tile IS NULL THEN 'null'
           WHEN starts_with(upper(tile), 'MULTIPOLYGON') THEN 'multipolygon'
           WHEN regexp_matches(upper(tile), '^POLYGON\s') THEN 'space'
           WHEN starts_with(upper(tile), 'POLYGON(') THEN 'case'
           ELSE 'other'
       END AS reason
FROM speed_tiles
WHERE tile IS NULL OR NOT starts_with(tile, 'POLYGON(')
