-- Reference query written without the library's expressions.
SELECT mcc,
       CASE WHEN regexp_matches(trim(mcc), '^[0-9]+$') THEN CAST(trim(mcc) AS INTEGER) END AS code,
       count(*) AS rows,
       coalesce(regexp_matches(mcc, '^[0-9]+$') AND CAST(CAST(mcc AS BIGINT) AS VARCHAR) = mcc, false) AS exact
FROM cell_dump
GROUP BY mcc
