-- Stations, series and spread of series means per run date and category.
WITH latest AS (
    SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds
), batches AS (
    SELECT r.* FROM raw_readings r JOIN latest l ON r.ds = l.ds AND r.landed_at = l.landed_at
), pts AS (
    SELECT ds, timeseriesdata_id, unnest("values") AS p FROM batches
), win AS (
    SELECT ds, timeseriesdata_id, p.timestamp AS ms, p.value AS v
    FROM pts
    WHERE p.timestamp BETWEEN date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000 - 82800000
                          AND date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000
), clean AS (
    SELECT CASE WHEN regexp_full_match(trim(timeseriesdata_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(timeseriesdata_id) AS INTEGER) END AS timeseriesdata_id,
           ms AS epoch_milliseconds,
           CASE WHEN isnan(v) THEN NULL ELSE CAST(v AS FLOAT) END AS value,
           (ms - ms % 1000) // 1000 AS epoch_seconds,
           strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S') AS timestamp,
           'CET' AS timezone,
           ds
    FROM win
),
station_rows AS (
    SELECT properties.id AS station_id, properties.label AS station_label,
           string_split_regex(properties.label, '[ \t\n\v\f\r]-[ \t\n\v\f\r]|[ \t\n\v\f\r]\(')[2] AS station_native_city,
           geometry.type AS station_coordinates_type, type AS station_type,
           CASE WHEN isnan(geometry.coordinates[1]) THEN NULL ELSE geometry.coordinates[1] END AS lon,
           CASE WHEN isnan(geometry.coordinates[2]) THEN NULL ELSE geometry.coordinates[2] END AS lat,
           CASE WHEN isnan(geometry.coordinates[3]) THEN NULL ELSE geometry.coordinates[3] END AS z,
           properties.timeseries AS series
    FROM station_catalog
), positions AS (
    SELECT DISTINCT lon, lat FROM station_rows WHERE lon IS NOT NULL AND lat IS NOT NULL
), candidates AS (
    SELECT q.lon, q.lat, p.place_id, p.postal_code, p.county, p.city, p.state, p.region, p.country,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - CAST(q.lat AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(q.lat AS DOUBLE))) * cos(radians(p.lat))
                 * pow(sin(radians(p.lon - CAST(q.lon AS DOUBLE)) / 2), 2)))) AS d
    FROM positions q CROSS JOIN places p
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY d, place_id) AS rn
    FROM candidates WHERE d <= 10.0
), addresses AS (
    SELECT q.lon, q.lat, r.place_id, r.postal_code, r.county, r.city, r.state, r.region, r.country
    FROM positions q LEFT JOIN ranked r ON r.lon = q.lon AND r.lat = q.lat AND r.rn = 1
),
located AS (
    SELECT s.*, a.postal_code AS station_geopy_postal_code, a.county AS station_geopy_county,
           a.city AS station_geopy_city, a.state AS station_geopy_state,
           a.region AS station_geopy_region, a.country AS station_geopy_country
    FROM station_rows s LEFT JOIN addresses a ON a.lon = s.lon AND a.lat = s.lat
), pairs AS (
    SELECT DISTINCT station_native_city, station_geopy_country FROM located
    WHERE station_native_city IS NOT NULL AND station_geopy_country IS NOT NULL
), named AS (
    SELECT lower(trim(name)) AS k, country, place_id, lon, lat,
           row_number() OVER (PARTITION BY lower(trim(name)), country ORDER BY place_id) AS rn
    FROM places
), city_positions AS (
    SELECT p.station_native_city, p.station_geopy_country, n.place_id,
           CAST(n.lon AS FLOAT) AS lon, CAST(n.lat AS FLOAT) AS lat
    FROM pairs p LEFT JOIN named n
      ON n.rn = 1 AND trim(p.station_native_city) <> ''
     AND n.k = lower(trim(p.station_native_city)) AND n.country = p.station_geopy_country
),
enriched AS (
    SELECT l.*, c.lon AS station_native_city_lon, c.lat AS station_native_city_lat
    FROM located l LEFT JOIN city_positions c
      ON c.station_native_city = l.station_native_city AND c.station_geopy_country = l.station_geopy_country
), exploded AS (
    SELECT *, unnest(map_entries(series)) AS e FROM enriched
), snapshot AS (
    SELECT station_id, station_label, station_native_city,
           station_geopy_postal_code, station_geopy_county, station_geopy_city, station_geopy_state,
           station_geopy_region, station_geopy_country, station_native_city_lon, station_native_city_lat,
           station_coordinates_type, station_type, e.key AS timeseries_id,
           e.value['service'].id AS station_services_id, e.value['service'].label AS station_services_label,
           e.value['offering'].id AS station_offering_id, e.value['offering'].label AS station_offering_label,
           e.value['feature'].id AS station_feature_id, e.value['feature'].label AS station_feature_label,
           e.value['procedure'].id AS station_procedure_id, e.value['procedure'].label AS station_procedure_label,
           e.value['phenomenon'].id AS station_phenomenon_id, e.value['phenomenon'].label AS station_phenomenon_label,
           e.value['category'].id AS station_category_id, e.value['category'].label AS station_category_label,
           lon AS station_coordinates_lon, lat AS station_coordinates_lat, z AS station_coordinates_z
    FROM exploded
),
days AS (
    SELECT DISTINCT ds FROM raw_readings
), means AS (
    SELECT ds, timeseriesdata_id, avg(value) AS average_value FROM clean GROUP BY ds, timeseriesdata_id
), report AS (
    SELECT s.*, d.ds, m.average_value
    FROM snapshot s CROSS JOIN days d
    LEFT JOIN means m
      ON m.ds = d.ds AND m.timeseriesdata_id =
         CASE WHEN regexp_full_match(trim(s.timeseries_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.timeseries_id) AS INTEGER) END
)
SELECT ds, station_category_id,
       count(DISTINCT station_id) AS stations, count(DISTINCT timeseries_id) AS series,
       count(DISTINCT CASE WHEN average_value IS NOT NULL THEN timeseries_id END) AS series_with_data,
       min(average_value) AS min_average, max(average_value) AS max_average, avg(average_value) AS mean_average
FROM report GROUP BY ALL
