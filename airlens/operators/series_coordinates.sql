-- Series ids and their station's text coordinates read as floats.
SELECT id AS timeseries_id_text,
       CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS timeseries_id,
       CASE WHEN regexp_full_match(station.geometry.coordinates[1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[1]) AS FLOAT) END AS x,
       CASE WHEN regexp_full_match(station.geometry.coordinates[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[2]) AS FLOAT) END AS y,
       CASE WHEN regexp_full_match(station.geometry.coordinates[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(station.geometry.coordinates[3]) AS FLOAT) END AS z
FROM series_catalog
