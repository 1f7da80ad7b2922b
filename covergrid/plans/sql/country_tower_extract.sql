-- Reference query written without the library's expressions.
SELECT * FROM cell_dump WHERE mcc = '342' 
