-- Rejected batches and points of the latest landings with their reason.
WITH latest AS (
    SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds
), batches AS (
    SELECT r.* FROM raw_readings r JOIN latest l ON r.ds = l.ds AND r.landed_at = l.landed_at
),
l AS (
    SELECT *, CASE WHEN regexp_full_match(trim(timeseriesdata_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(timeseriesdata_id) AS INTEGER) END AS sid, date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000 AS hi FROM batches
), row_rejects AS (
    SELECT ds, timeseriesdata_id,
           CASE WHEN sid IS NULL THEN 'bad_id' WHEN "values" IS NULL THEN 'null_batch'
                WHEN len("values") = 0 THEN 'empty_batch' END AS reason,
           CAST(NULL AS BIGINT) AS epoch_milliseconds, CAST(NULL AS DOUBLE) AS value
    FROM l
), point_rejects AS (
    SELECT ds, timeseriesdata_id,
           CASE WHEN NOT (p.timestamp BETWEEN hi - 82800000 AND hi) THEN 'outside_window'
                WHEN p.value IS NULL OR isnan(p.value) THEN 'missing_value'
                WHEN p.value = -999 THEN 'sentinel' END AS reason,
           p.timestamp AS epoch_milliseconds, p.value AS value
    FROM (SELECT *, unnest("values") AS p FROM l WHERE sid IS NOT NULL AND len("values") > 0)
)
SELECT * FROM row_rejects WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM point_rejects WHERE reason IS NOT NULL
