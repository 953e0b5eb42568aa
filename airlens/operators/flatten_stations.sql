-- One row per station and series entry with facet columns, no geocoding.
WITH e AS (
    SELECT properties.id AS station_id, properties.label AS station_label, type AS station_type,
           geometry.coordinates[1] AS coordinates_x, geometry.coordinates[2] AS coordinates_y,
           geometry.type AS coordinates_type,
           unnest(map_entries(properties.timeseries)) AS s
    FROM station_catalog
)
SELECT station_id, station_label, station_type, s.key AS timeseries_id,
       s.value['service'].id AS timeseries_services_id, s.value['service'].label AS timeseries_services_label,
       s.value['offering'].id AS timeseries_offering_id, s.value['offering'].label AS timeseries_offering_label,
       s.value['feature'].id AS timeseries_feature_id, s.value['feature'].label AS timeseries_feature_label,
       s.value['procedure'].id AS timeseries_procedure_id, s.value['procedure'].label AS timeseries_procedure_label,
       s.value['phenomenon'].id AS timeseries_phenomenon_id, s.value['phenomenon'].label AS timeseries_phenomenon_label,
       s.value['category'].id AS timeseries_category_id, s.value['category'].label AS timeseries_category_label,
       coordinates_x, coordinates_y, coordinates_type
FROM e
