-- The second piece of each station label split at ' - ' or ' (' (any whitespace).
SELECT properties.id AS station_id, properties.label AS station_label,
       string_split_regex(properties.label, '[ \t\n\v\f\r]-[ \t\n\v\f\r]|[ \t\n\v\f\r]\(')[2] AS station_native_city
FROM station_catalog
