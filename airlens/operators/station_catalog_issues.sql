-- One row per station catalog row and issue.
WITH repeated AS (
    SELECT properties.id AS id FROM station_catalog WHERE properties.id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1
), rows_ AS (
    SELECT s.*, r.id IS NOT NULL AS is_repeated, s.geometry.coordinates AS c,
           string_split_regex(s.properties.label, '[ \t\n\v\f\r]-[ \t\n\v\f\r]|[ \t\n\v\f\r]\(')[2] AS city
    FROM station_catalog s LEFT JOIN repeated r ON r.id = s.properties.id
)
SELECT station_id, station_label, issue FROM (
    SELECT properties.id AS station_id, properties.label AS station_label, unnest([
        CASE WHEN properties.timeseries IS NULL OR cardinality(properties.timeseries) = 0 THEN 'no_series' END,
        CASE WHEN geometry IS NULL OR c IS NULL OR len(c) < 2 OR c[1] IS NULL OR c[2] IS NULL
                  OR isnan(c[1]) OR isnan(c[2]) THEN 'no_position' END,
        CASE WHEN c[1] = 0 AND c[2] = 0 THEN 'zero_position' END,
        CASE WHEN city IS NULL OR city = '' THEN 'no_city' END,
        CASE WHEN is_repeated THEN 'id_repeated' END,
        CASE WHEN list_bool_or(list_transform(map_values(properties.timeseries),
                  lambda m: NOT (coalesce(map_contains(m, 'service'), false) AND coalesce(map_contains(m, 'offering'), false) AND coalesce(map_contains(m, 'feature'), false) AND coalesce(map_contains(m, 'procedure'), false) AND coalesce(map_contains(m, 'phenomenon'), false) AND coalesce(map_contains(m, 'category'), false)))) THEN 'missing_facet' END
    ]) AS issue
    FROM rows_
)
WHERE issue IS NOT NULL
