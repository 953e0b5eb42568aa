-- One typed row per point of each run date's latest landing inside its request window.
WITH latest AS (
    SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds
), batches AS (
    SELECT r.* FROM raw_readings r JOIN latest l ON r.ds = l.ds AND r.landed_at = l.landed_at
), pts AS (
    SELECT ds, timeseriesdata_id, unnest("values") AS p FROM batches
), win AS (
    SELECT ds, timeseriesdata_id, p.timestamp AS ms, p.value AS v
    FROM pts
    WHERE p.timestamp BETWEEN date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000 - 82800000
                          AND date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 86400000
), clean AS (
    SELECT CASE WHEN regexp_full_match(trim(timeseriesdata_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(timeseriesdata_id) AS INTEGER) END AS timeseriesdata_id,
           ms AS epoch_milliseconds,
           CASE WHEN isnan(v) THEN NULL ELSE CAST(v AS FLOAT) END AS value,
           (ms - ms % 1000) // 1000 AS epoch_seconds,
           strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S') AS timestamp,
           'CET' AS timezone,
           ds
    FROM win
)
SELECT * FROM clean
