-- Correlation and slope per metric with textbook formulas over the per-tile table.
WITH parsed AS (
    SELECT ogc_fid AS tile_id, avg_d_kbps, avg_u_kbps,
           regexp_extract_all(tile, '[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?') AS nums
    FROM speed_tiles WHERE starts_with(tile, 'POLYGON(')
), bounds AS (
    SELECT tile_id, avg_d_kbps,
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
               ELSE 'OTHER'
           END AS radio_norm
    FROM cell_towers
), counts AS (
    SELECT r.tile_id, any_value(r.avg_d_kbps) AS y,
           count(c.lon) AS towers_all,
           count(CASE WHEN c.radio_norm = 'LTE' THEN 1 END) AS towers_lte,
           count(CASE WHEN c.radio_norm = '5G' THEN 1 END) AS towers_5g
    FROM region r
    LEFT JOIN cells c ON c.lon IS NOT NULL AND c.lat IS NOT NULL
     AND c.lon BETWEEN r.xmin AND r.xmax AND c.lat BETWEEN r.ymin AND r.ymax
    GROUP BY r.tile_id
), nearest AS (
    SELECT r.tile_id, min(2 * 6371008.7714 * asin(sqrt(least(1.0,
               pow(sin((radians(c.lat) - radians(r.cy)) / 2), 2)
               + cos(radians(r.cy)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(r.cx)) / 2), 2))))) AS d
    FROM region r JOIN cells c ON c.radio_norm = 'LTE' AND c.lon IS NOT NULL AND c.lat IS NOT NULL
    GROUP BY r.tile_id
), long AS (
    SELECT 'towers_all' AS metric, CAST(towers_all AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM counts
    UNION ALL SELECT 'towers_lte', towers_lte, y FROM counts
    UNION ALL SELECT 'towers_5g', towers_5g, y FROM counts
    UNION ALL SELECT 'meters_to_nearest_lte', n.d, k.y FROM counts k LEFT JOIN nearest n USING (tile_id)
), m AS (
    SELECT metric, count(*) AS pairs, covar_pop(x, y) AS cv, var_pop(x) AS vx, var_pop(y) AS vy
    FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY metric
)
SELECT metric, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS correlation,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cv / vx END AS slope
FROM m
