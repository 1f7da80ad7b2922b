-- Zoom-12 vector-tile boxes of the all-cells layer from tile bounds, with the
-- same edge tolerance (1e-9 tile widths) and rounding half away from zero.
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
       CAST(any_value(r.avg_d_kbps) AS DECIMAL(12, 2)) AS avg_download_kbps,
       CAST(any_value(r.avg_u_kbps) AS DECIMAL(12, 2)) AS avg_upload_kbps
    FROM region r
    LEFT JOIN cells c
      ON c.lon IS NOT NULL AND c.lat IS NOT NULL
     AND c.lon BETWEEN r.xmin AND r.xmax AND c.lat BETWEEN r.ymin AND r.ymax
    GROUP BY r.tile_id
), m AS (
    SELECT k.tile_id, k.towers_all,
           6378137 * radians(r.xmin) AS mx0, 6378137 * ln(tan(pi() / 4 + radians(r.ymin) / 2)) AS my0,
           6378137 * radians(r.xmax) AS mx1, 6378137 * ln(tan(pi() / 4 + radians(r.ymax) / 2)) AS my1,
           pi() * 6378137 AS half, 2 * pi() * 6378137 / 4096 AS s
    FROM counts k JOIN region r USING (tile_id)
), t AS (
    SELECT m.*, x, y FROM m,
        range(CAST(floor((mx0 + half) / s + 1e-9) AS BIGINT), CAST(ceil((mx1 + half) / s - 1e-9) AS BIGINT)) AS a(x),
        range(CAST(floor((half - my1) / s + 1e-9) AS BIGINT), CAST(ceil((half - my0) / s - 1e-9) AS BIGINT)) AS b(y)
)
SELECT 12 AS z, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, tile_id,
       CAST(least(greatest(round((mx0 - (x * s - half)) / s * 4096), -256), 4352) AS INTEGER) AS px_min,
       CAST(least(greatest(round(((half - y * s) - my1) / s * 4096), -256), 4352) AS INTEGER) AS py_min,
       CAST(least(greatest(round((mx1 - (x * s - half)) / s * 4096), -256), 4352) AS INTEGER) AS px_max,
       CAST(least(greatest(round(((half - y * s) - my0) / s * 4096), -256), 4352) AS INTEGER) AS py_max,
       towers_all
FROM t
