-- Reference query written without the library's expressions.
SELECT mcc, mnc, count(*) AS cells, count(DISTINCT (mcc, mnc, lac, cellid)) AS distinct_cells
FROM cell_towers
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -59.95 AND -59.35 AND lat BETWEEN 13.03 AND 13.40
GROUP BY mcc, mnc
