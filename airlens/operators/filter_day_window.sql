-- Each batch with its points restricted to the run date's request window.
WITH b AS (
    SELECT *, date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000 AS hi FROM raw_readings
)
SELECT ds, landed_at, timeseriesdata_id,
       list_filter("values", lambda p: p.timestamp BETWEEN hi - 82800000 AND hi) AS "values",
       CAST(coalesce(len("values") - len(list_filter("values", lambda p: p.timestamp BETWEEN hi - 82800000 AND hi)), 0) AS INTEGER) AS dropped_points
FROM b
