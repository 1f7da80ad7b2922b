-- Brute-force check: every region tile against every cell, tile bounds from the
-- WKT numbers (tiles passing the POLYGON( guard are rectangles).
WITH parsed AS (
    SELECT ogc_fid AS tile_id, avg_d_kbps, avg_u_kbps,
           regexp_extract_all(tile, '[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?') AS nums
    FROM speed_tiles
    WHERE starts_with(tile, 'POLYGON(')
), bounds AS (
    SELECT tile_id, avg_d_kbps, avg_u_kbps,
           list_min([CAST(nums[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS xmin,
           list_max([CAST(nums[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS xmax,
           list_min([CAST(nums[2 * i] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS ymin,
           list_max([CAST(nums[2 * i] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS ymax
    FROM parsed
), region AS (
    SELECT *, (xmin + xmax) / 2 AS cx, (ymin + ymax) / 2 AS cy FROM bounds
    WHERE xmin <= -59.35 AND xmax >= -59.95 AND ymin <= 13.40 AND ymax >= 13.03
)
SELECT s.* FROM speed_tiles s JOIN region r ON r.tile_id = s.ogc_fid
