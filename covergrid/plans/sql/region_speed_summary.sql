-- Speeds per study region by brute force over tile centroids (bounds midpoints;
-- tiles passing the POLYGON( guard are rectangles).
WITH parsed AS (
    SELECT ogc_fid, avg_d_kbps, avg_u_kbps, tests,
           regexp_extract_all(tile, '[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?') AS n
    FROM speed_tiles WHERE starts_with(tile, 'POLYGON(')
), c AS (
    SELECT *, (list_min([CAST(n[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)])
             + list_max([CAST(n[2 * i - 1] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)])) / 2 AS cx,
              (list_min([CAST(n[2 * i] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)])
             + list_max([CAST(n[2 * i] AS DOUBLE) FOR i IN range(1, len(n) // 2 + 1)])) / 2 AS cy
    FROM parsed
)
SELECT r.region_id, count(c.ogc_fid) AS tiles, avg(c.avg_d_kbps) AS mean_download_kbps,
       avg(c.avg_u_kbps) AS mean_upload_kbps, CAST(coalesce(sum(c.tests), 0) AS BIGINT) AS tests
FROM study_regions r
LEFT JOIN c ON c.cx BETWEEN r.xmin AND r.xmax AND c.cy BETWEEN r.ymin AND r.ymax
GROUP BY r.region_id
