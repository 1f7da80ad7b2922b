-- Page plan by brute force: every cell point tested against every crawl cell.
WITH r AS (
    SELECT xmin, ymin, xmax, ymax,
           CAST(ceil((CAST(xmax AS DECIMAL(24, 10)) - CAST(xmin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS nx,
           CAST(ceil((CAST(ymax AS DECIMAL(24, 10)) - CAST(ymin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS ny
    FROM study_regions WHERE region_id = 1
), cells AS (
    SELECT xmin + ix * 0.01 AS lon0, ymin + iy * 0.01 AS lat0,
           least(xmin + ix * 0.01 + 0.01, xmax) AS lon1, least(ymin + iy * 0.01 + 0.01, ymax) AS lat1,
           xmax, ymax, ix, iy, nx, ny
    FROM r, range(0, r.nx) AS x(ix), range(0, r.ny) AS y(iy)
), counted AS (
    SELECT printf('%.5f,%.5f,%.5f,%.5f', c.lat0, c.lon0, c.lat1, c.lon1) AS label, count(*) AS n
    FROM cells c JOIN cell_towers t
      ON t.lon IS NOT NULL AND t.lat IS NOT NULL
     AND t.lon >= c.lon0 AND t.lon <= c.xmax AND (t.lon < c.lon1 OR (t.lon = c.xmax AND c.ix = c.nx - 1))
     AND t.lat >= c.lat0 AND t.lat <= c.ymax AND (t.lat < c.lat1 OR (t.lat = c.ymax AND c.iy = c.ny - 1))
    GROUP BY 1
)
SELECT label, CAST(o AS INTEGER) AS "offset", CAST(n AS BIGINT) AS cell_count,
       CAST(least(50, n - o) AS INTEGER) AS page_rows
FROM counted, range(0, n, 50) AS p(o)
