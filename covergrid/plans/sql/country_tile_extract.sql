-- Reference query written without the library's expressions.
SELECT * FROM speed_tiles WHERE country_name = 'Coral Isles' 
