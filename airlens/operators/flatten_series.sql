-- The series catalog flattened, values as landed.
SELECT id AS timeseries_id, label AS timeseries_label, uom AS timeseries_uom,
       station.properties.id AS timeseries_station_id,
       station.properties.label AS timeseries_station_label,
       station.type AS timeseries_station_type,
       station.geometry.coordinates[1] AS station_coordinates_x,
       station.geometry.coordinates[2] AS station_coordinates_y,
       station.geometry.type AS station_coordinates_type
FROM series_catalog
