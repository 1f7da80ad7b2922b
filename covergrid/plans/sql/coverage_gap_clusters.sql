-- Gap-tile clusters by brute force: all adjacent pairs, then transitive closure.
WITH RECURSIVE parsed AS (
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
       CAST(count(CASE WHEN c.radio_norm = 'LTE' THEN 1 END) AS BIGINT) AS towers_lte,
       CAST(any_value(r.avg_d_kbps) AS DECIMAL(12, 2)) AS avg_download_kbps,
       CAST(any_value(r.avg_u_kbps) AS DECIMAL(12, 2)) AS avg_upload_kbps
    FROM region r
    LEFT JOIN cells c
      ON c.lon IS NOT NULL AND c.lat IS NOT NULL
     AND c.lon BETWEEN r.xmin AND r.xmax AND c.lat BETWEEN r.ymin AND r.ymax
    GROUP BY r.tile_id
), gaps AS (
    SELECT k.tile_id, r.xmin, r.ymin, r.xmax, r.ymax
    FROM counts k JOIN region r USING (tile_id) WHERE k.towers_lte = 0
), edges AS (
    SELECT a.tile_id AS u, b.tile_id AS v
    FROM gaps a JOIN gaps b ON a.tile_id <> b.tile_id
    WHERE (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin) > 0 AND least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin) >= 0)
       OR (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin) >= 0 AND least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin) > 0)
), reach(a, b) AS (
    SELECT tile_id, tile_id FROM gaps
    UNION
    SELECT r.a, e.v FROM reach r JOIN edges e ON e.u = r.b
), comp AS (
    SELECT a AS tile_id, min(b) AS cluster_id FROM reach GROUP BY a
)
SELECT tile_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_tiles FROM comp
