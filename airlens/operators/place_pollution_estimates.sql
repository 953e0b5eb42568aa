-- Distance-weighted mean of the series means within 10 km of every place.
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
)
, daily AS (
    SELECT ds, timeseriesdata_id, avg(value) AS average_value FROM clean GROUP BY ALL
), entries AS (
    SELECT properties.id AS station_id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat,
           unnest(map_entries(properties.timeseries)) AS e
    FROM station_catalog
), series AS (
    SELECT DISTINCT station_id, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat, e.key AS timeseries_id,
           TRY_CAST(trim(e.key) AS INTEGER) AS id, map_extract(e.value, 'category')[1].id AS station_category_id
    FROM entries WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
), measured AS (
    SELECT s.*, d.ds, d.average_value FROM series s JOIN daily d ON d.timeseriesdata_id = s.id WHERE d.average_value IS NOT NULL
), near AS (
    SELECT p.place_id, s.lon, s.lat, greatest(0.1, 2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))))) AS km
    FROM places p CROSS JOIN (SELECT DISTINCT lon, lat FROM series) s
)
SELECT n.place_id, m.ds, m.station_category_id, sum(m.average_value / (n.km * n.km)) / sum(1 / (n.km * n.km)) AS estimated_value,
       count(*) AS measurements
FROM near n JOIN measured m ON m.lon = n.lon AND m.lat = n.lat
WHERE n.km <= 10.0
GROUP BY n.place_id, m.ds, m.station_category_id
