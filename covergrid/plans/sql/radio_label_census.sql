-- Reference query written without the library's expressions.
WITH cells AS (
    SELECT *,
           CASE
               WHEN regexp_matches(upper(coalesce(radio, '')), '(^|[^A-Z])NR([^A-Z]|$)')
                 OR upper(coalesce(radio, '')) = '5G'
                 OR contains(upper(coalesce(radio, '')), '5G_NR')
                 OR contains(upper(coalesce(radio, '')), 'NR5G')
                 OR contains(upper(coalesce(radio, '')), 'NSA5G') THEN '5G'
               WHEN contains(upper(coalesce(radio, '')), 'LTE') THEN 'LTE'
               WHEN upper(coalesce(radio, '')) IN ('UMTS', 'WCDMA', 'HSPA', 'HSPA+', '3G') THEN '3G'
               WHEN upper(coalesce(radio, '')) IN ('GSM', 'EDGE', '2G') THEN '2G'
               ELSE 'OTHER'
           END AS radio_norm
    FROM cell_towers
)
SELECT radio, any_value(radio_norm) AS radio_norm, any_value(CASE
               WHEN contains(upper(coalesce(radio, '')), '5G') THEN '5G'
               WHEN contains(upper(coalesce(radio, '')), 'LTE') THEN 'LTE'
               WHEN contains(upper(coalesce(radio, '')), 'UMTS') THEN '3G'
               WHEN contains(upper(coalesce(radio, '')), 'GSM') THEN '2G'
               ELSE 'OTHER'
           END) AS radio_article, count(*) AS cells
FROM cells GROUP BY radio
