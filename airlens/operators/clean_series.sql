-- The series catalog typed into eleven columns for the greatest run date.
SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS timeseries_id,
       label AS timeseries_label, uom AS timeseries_uom,
       station.properties.id AS timeseries_station_id,
       station.properties.label AS timeseries_station_label,
       station.type AS timeseries_station_type,
       CASE WHEN regexp_full_match(station.geometry.coordinates[1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[1]) AS FLOAT) END AS timeseries_station_coordinates_x,
       CASE WHEN regexp_full_match(station.geometry.coordinates[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[2]) AS FLOAT) END AS timeseries_station_coordinates_y,
       CASE WHEN regexp_full_match(station.geometry.coordinates[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[3]) AS FLOAT) END AS timeseries_station_coordinates_z,
       station.geometry.type AS timeseries_station_coordinates_type,
       (SELECT max(ds) FROM raw_readings) AS ds
FROM series_catalog
