-- The category catalog renamed and stamped with the greatest run date.
SELECT id AS category_id, label, (SELECT max(ds) FROM raw_readings) AS ds FROM pollutant_categories
