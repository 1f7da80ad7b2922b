-- Brute-force check: every tile of the world against every cell, tile bounds from the
-- WKT numbers (tiles passing the POLYGON( guard are rectangles).
WITH parsed AS (
    SELECT ogc_fid AS tile_id, quadkey, iso_country, tests, avg_d_kbps, avg_u_kbps,
           regexp_extract_all(tile, '[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?') AS nums
    FROM speed_tiles
    WHERE starts_with(tile, 'POLYGON(')
), bounds AS (
    SELECT tile_id, quadkey, iso_country, tests, avg_d_kbps, avg_u_kbps,
           list_min([CAST(nums[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS xmin,
           list_max([CAST(nums[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS xmax,
           list_min([CAST(nums[2 * i] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS ymin,
           list_max([CAST(nums[2 * i] AS DOUBLE) FOR i IN range(1, len(nums) // 2 + 1)]) AS ymax
    FROM parsed
), world AS (
    SELECT *, (xmin + xmax) / 2 AS cx, (ymin + ymax) / 2 AS cy FROM bounds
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
       CAST(count(CASE WHEN c.radio_norm = '5G' THEN 1 END) AS BIGINT) AS towers_5g
    FROM world r
    LEFT JOIN cells c
      ON c.lon IS NOT NULL AND c.lat IS NOT NULL
     AND c.lon BETWEEN r.xmin AND r.xmax AND c.lat BETWEEN r.ymin AND r.ymax
    GROUP BY r.tile_id
)
SELECT z.zoom, left(b.quadkey, z.zoom) AS quadkey, count(*) AS tiles, CAST(sum(k.towers_all) AS BIGINT) AS towers_all,
       CAST(sum(k.towers_lte) AS BIGINT) AS towers_lte, CAST(sum(k.towers_5g) AS BIGINT) AS towers_5g,
       CAST(sum(b.tests) AS BIGINT) AS tests, avg(b.avg_d_kbps) AS mean_download_kbps, avg(b.avg_u_kbps) AS mean_upload_kbps
FROM world b JOIN counts k USING (tile_id)
JOIN (SELECT CAST(unnest(range(0, 17)) AS INTEGER) AS zoom) z ON length(b.quadkey) >= z.zoom
GROUP BY ALL
