-- Reference query written without the library's expressions.
SELECT *, CASE
               WHEN contains(upper(coalesce(radio, '')), '5G') THEN '5G'
               WHEN contains(upper(coalesce(radio, '')), 'LTE') THEN 'LTE'
               WHEN contains(upper(coalesce(radio, '')), 'UMTS') THEN '3G'
               WHEN contains(upper(coalesce(radio, '')), 'GSM') THEN '2G'
               ELSE 'OTHER'
           END AS radio_norm
FROM cell_towers
