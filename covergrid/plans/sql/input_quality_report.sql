-- Input health counts written directly over the two tables.
WITH bounds AS (
    SELECT ogc_fid,
           list_min([CAST(n[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)]) AS xmin,
           list_max([CAST(n[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)]) AS xmax,
           list_min([CAST(n[2 * i] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)]) AS ymin,
           list_max([CAST(n[2 * i] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)]) AS ymax
    FROM (SELECT ogc_fid, regexp_extract_all(tile, '[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?') AS n
          FROM speed_tiles WHERE starts_with(tile, 'POLYGON('))
)
SELECT 'cells' AS "check", (SELECT count(*) FROM cell_towers) AS value
UNION ALL SELECT 'cells_without_point', (SELECT count(*) FROM cell_towers WHERE lon IS NULL OR lat IS NULL)
UNION ALL SELECT 'cells_at_origin', (SELECT count(*) FROM cell_towers WHERE lon = 0 AND lat = 0)
UNION ALL SELECT 'cell_repeat_rows', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cell_towers)) FROM cell_towers)
UNION ALL SELECT 'tiles', (SELECT count(*) FROM speed_tiles)
UNION ALL SELECT 'tiles_without_polygon', (SELECT count(*) FROM speed_tiles WHERE tile IS NULL OR NOT starts_with(tile, 'POLYGON('))
UNION ALL SELECT 'tiles_in_region', (SELECT count(*) FROM bounds WHERE xmin <= -59.35 AND xmax >= -59.95 AND ymin <= 13.40 AND ymax >= 13.03)
UNION ALL SELECT 'tiles_null_upload', (SELECT count(*) FROM speed_tiles WHERE avg_u_kbps IS NULL)
UNION ALL SELECT 'tile_repeat_geometries', (SELECT count(*) FROM speed_tiles WHERE quadkey IN (SELECT quadkey FROM speed_tiles GROUP BY quadkey HAVING count(*) > 1))
