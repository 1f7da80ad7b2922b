-- Reference query written without the library's expressions.
SELECT CASE WHEN lat IS NOT NULL THEN lon END AS lon, CASE WHEN lon IS NOT NULL THEN lat END AS lat, radio
FROM cell_towers
