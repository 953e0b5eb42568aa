-- Station series whose category is missing or not in the category catalog.
WITH flat AS (
    SELECT properties.id AS station_id, unnest(map_entries(properties.timeseries)) AS e FROM station_catalog
)
SELECT DISTINCT station_id, e.key AS timeseries_id, e.value['category'].id AS category_id,
       e.value['category'].label AS category_label
FROM flat
WHERE e.value['category'].id IS NULL
   OR e.value['category'].id NOT IN (SELECT id FROM pollutant_categories WHERE id IS NOT NULL)
