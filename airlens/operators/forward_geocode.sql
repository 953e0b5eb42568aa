-- Position of every (label city, geocoded country) pair by name lookup in the gazetteer.
WITH station_rows AS (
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
)
SELECT * FROM city_positions
