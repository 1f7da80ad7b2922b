-- Reference query written without the library's expressions.
SELECT *, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS geom
FROM cell_towers
