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
), cells AS (
    SELECT *,
           CASE
               WHEN regexp_matches(upper(coalesce(radio, '')), '(^|[^A-Z])NR([^A-Z]|$)')
                 OR upper(coalesce(radio, '')) = '5G'
                 OR contains(upper(coalesce(radio, '')), '5G_NR')
                 OR contains(upper(coalesce(radio, '')), 'NR5G')
                 OR contains(upper(coalesce(radio, '')), 'NSA5G') THEN '5G'
               WHEN contains(upper(coalesce(radio, '')), 'LTE') THEN 'LTE'
               WHEN upper(coalesce(radio, '')) IN ('UMTS', 'WCDMA', 'HSPA', 'HSPA+', '3G') THEN '3G'
               WHEN upper(coalesce(radio, '')) IN ('GSM', 'EDGE', '2G') THEN '2G'
               ELSE 'OTHER'
           END AS radio_norm
    FROM cell_towers
), counts AS (
    SELECT r.tile_id,
       CAST(count(CASE WHEN c.lon IS NOT NULL THEN 1 END) AS BIGINT) AS towers_all,
       CAST(count(CASE WHEN c.radio_norm = 'LTE' THEN 1 END) AS BIGINT) AS towers_lte,
       CAST(count(CASE WHEN c.radio_norm = '5G' THEN 1 END) AS BIGINT) AS towers_5g,
       CAST(any_value(r.avg_d_kbps) AS DECIMAL(12, 2)) AS avg_download_kbps,
       CAST(any_value(r.avg_u_kbps) AS DECIMAL(12, 2)) AS avg_upload_kbps
    FROM region r
    LEFT JOIN cells c
      ON c.lon IS NOT NULL AND c.lat IS NOT NULL
     AND c.lon BETWEEN r.xmin AND r.xmax AND c.lat BETWEEN r.ymin AND r.ymax
    GROUP BY r.tile_id
), classes AS (
    SELECT 'all' AS layer, tile_id, towers_all AS value,
           CAST((towers_all > 5)::INT + (towers_all > 10)::INT + (towers_all > 20)::INT + (towers_all > 30)::INT + (towers_all > 40)::INT AS INTEGER) AS class
    FROM counts
    UNION ALL
    SELECT 'lte', tile_id, towers_lte,
           CAST((towers_lte > 2)::INT + (towers_lte > 6)::INT + (towers_lte > 12)::INT + (towers_lte > 18)::INT + (towers_lte > 25)::INT AS INTEGER)
    FROM counts
    UNION ALL
    SELECT '5g', tile_id, towers_5g,
           CAST((towers_5g > 2)::INT + (towers_5g > 6)::INT + (towers_5g > 12)::INT + (towers_5g > 18)::INT + (towers_5g > 25)::INT AS INTEGER)
    FROM counts
), grid AS (
    SELECT l.layer, CAST(c.class AS INTEGER) AS class
    FROM (VALUES ('all'), ('lte'), ('5g')) l(layer), range(0, 6) c(class)
)
SELECT g.layer, g.class, CAST(count(k.tile_id) AS BIGINT) AS tiles
FROM grid g LEFT JOIN classes k ON k.layer = g.layer AND k.class = g.class
GROUP BY g.layer, g.class
