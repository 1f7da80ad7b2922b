-- Reference query written without the library's expressions.
SELECT 12 AS zoom,
       CAST(floor((lon + 180) / 360 * 256 * 4096 / 18) AS BIGINT) AS cx,
       CAST(floor((1 - ln(tan(pi() / 4 + radians(lat) / 2)) / pi()) / 2 * 256 * 4096 / 18) AS BIGINT) AS cy,
       count(*) AS points
FROM cell_towers
WHERE lon IS NOT NULL AND lat IS NOT NULL AND abs(lat) < 85.0511287798
GROUP BY ALL
