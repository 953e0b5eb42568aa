-- Every point of every landed batch, values as landed.
SELECT timeseriesdata_id AS timeseries_data_id,
       p.timestamp AS timeseries_data_timestamp,
       p.value AS timeseries_data_value
FROM (SELECT timeseriesdata_id, unnest("values") AS p FROM raw_readings)
