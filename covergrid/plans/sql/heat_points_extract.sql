-- Heat points from the Point features, with the weight fallbacks written out.
WITH c AS (
    SELECT file_name, CAST(json_extract(body, '$.features') AS JSON[]) AS feats FROM layer_files
), e AS (
    SELECT file_name, i - 1 AS feature_index, feats[i] AS f
    FROM c, range(1, coalesce(len(feats), 0) + 1) AS t(i)
), p AS (
    SELECT file_name, feature_index,
           CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS lon,
           CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS lat,
           json_extract_string(f, '$.properties.weight') AS w
    FROM e WHERE json_extract_string(f, '$.geometry.type') = 'Point'
), n AS (
    SELECT *, CASE WHEN regexp_matches(w, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')
                   THEN CAST(trim(w) AS DOUBLE) END AS v
    FROM p WHERE lon IS NOT NULL AND lat IS NOT NULL
)
SELECT file_name, CAST(feature_index AS INTEGER) AS feature_index, lat, lon,
       CASE WHEN v IS NULL OR isnan(v) OR v = 0 THEN 1.0 ELSE v END AS weight
FROM n
