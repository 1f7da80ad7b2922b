-- Two quarters side by side, each without second imports of a row.
WITH q1 AS (
    SELECT quadkey, avg(avg_d_kbps) AS down, avg(avg_u_kbps) AS up, CAST(sum(tests) AS BIGINT) AS tests
    FROM (SELECT DISTINCT * EXCLUDE (ogc_fid) FROM speed_tiles) GROUP BY quadkey
), q2 AS (
    SELECT quadkey, avg(avg_d_kbps) AS down, avg(avg_u_kbps) AS up, CAST(sum(tests) AS BIGINT) AS tests
    FROM (SELECT DISTINCT * EXCLUDE (ogc_fid) FROM speed_tiles_q2) GROUP BY quadkey
)
SELECT quadkey, q1.down AS download_q1, q2.down AS download_q2, 100 * (q2.down - q1.down) / nullif(q1.down, 0) AS download_change_pct,
       q1.up AS upload_q1, q2.up AS upload_q2, 100 * (q2.up - q1.up) / nullif(q1.up, 0) AS upload_change_pct,
       q1.tests AS tests_q1, q2.tests AS tests_q2
FROM q1 FULL JOIN q2 USING (quadkey)
