-- Crawl cells of study region 1 by integer index, written directly.
WITH r AS (
    SELECT xmin, ymin, xmax, ymax,
           CAST(ceil((CAST(xmax AS DECIMAL(24, 10)) - CAST(xmin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS nx,
           CAST(ceil((CAST(ymax AS DECIMAL(24, 10)) - CAST(ymin AS DECIMAL(24, 10))) / 0.01) AS BIGINT) AS ny
    FROM study_regions WHERE region_id = 1
), cells AS (
    SELECT ix, iy, nx, xmin + ix * 0.01 AS lon0, ymin + iy * 0.01 AS lat0,
           least(xmin + ix * 0.01 + 0.01, xmax) AS lon1, least(ymin + iy * 0.01 + 0.01, ymax) AS lat1
    FROM r, range(0, r.nx) AS x(ix), range(0, r.ny) AS y(iy)
)
SELECT iy * nx + ix AS cell_id, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy, lon0, lat0, lon1, lat1,
       printf('%.5f,%.5f,%.5f,%.5f', lat0, lon0, lat1, lon1) AS label
FROM cells
