-- Greatest 8-hour running mean per run date and series with at least 18 running means.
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
, hourly AS (
    SELECT timeseriesdata_id, epoch_milliseconds // 3600000 AS h, avg(value) AS value
    FROM clean WHERE timeseriesdata_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT ds, date_diff('day', DATE '1970-01-01', CAST(ds AS DATE)) * 24 - k AS h
    FROM (SELECT DISTINCT ds FROM raw_readings) CROSS JOIN range(24) AS t(k)
), means AS (
    SELECT hours.ds, hours.h, hourly.timeseriesdata_id, avg(hourly.value) AS mean
    FROM hours JOIN hourly ON hourly.h BETWEEN hours.h - 7 AND hours.h
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT ds, timeseriesdata_id, max(mean) AS max_8h_mean, count(*) AS running_means
FROM means GROUP BY ds, timeseriesdata_id HAVING count(*) >= 18
