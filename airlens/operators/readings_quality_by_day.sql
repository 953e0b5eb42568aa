-- Batch, point, window, NULL, NaN, sentinel and hour counts per run date and series.
WITH latest AS (
    SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds
), batches AS (
    SELECT r.* FROM raw_readings r JOIN latest l ON r.ds = l.ds AND r.landed_at = l.landed_at
),
per AS (
    SELECT ds, timeseriesdata_id, len(coalesce("values", [])) AS points,
           list_filter(coalesce("values", []), lambda p: p.timestamp BETWEEN date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000 - 82800000 AND date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000) AS inw
    FROM batches
), counts AS (
    SELECT ds, timeseriesdata_id, count(*) AS batches, sum(points) AS points, sum(len(inw)) AS in_window,
           sum(len(list_filter(inw, lambda p: p.value IS NULL))) AS null_values,
           sum(len(list_filter(inw, lambda p: isnan(p.value)))) AS nan_values,
           sum(len(list_filter(inw, lambda p: p.value = -999))) AS sentinel_values
    FROM per GROUP BY ALL
), hours AS (
    SELECT ds, timeseriesdata_id, count(DISTINCT h) AS dh
    FROM (SELECT ds, timeseriesdata_id, unnest(list_transform(inw, lambda p: p.timestamp // 3600000)) AS h FROM per)
    GROUP BY ALL
)
SELECT c.ds, c.timeseriesdata_id, c.batches, c.points, c.in_window, c.null_values, c.nan_values,
       c.sentinel_values, coalesce(h.dh, 0) AS distinct_hours, 24 - coalesce(h.dh, 0) AS missing_hours
FROM counts c LEFT JOIN hours h ON h.ds = c.ds AND h.timeseriesdata_id = c.timeseriesdata_id
