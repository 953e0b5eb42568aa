-- The worst of all categories' levels in every hour, and per station and day.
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
, listed AS (
    SELECT properties.id AS station_id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat,
           unnest(map_entries(properties.timeseries)) AS e
    FROM station_catalog
), series AS (
    SELECT DISTINCT station_id, TRY_CAST(trim(e.key) AS INTEGER) AS id,
           map_extract(e.value, 'category')[1].id AS station_category_id
    FROM listed
), hourly AS (
    SELECT ds, station_id, station_category_id, epoch_milliseconds // 3600000 AS hour, avg(value) AS value
    FROM clean JOIN series ON clean.timeseriesdata_id = series.id
    WHERE value <> -999 AND station_id IS NOT NULL AND station_category_id IS NOT NULL
    GROUP BY ALL
), limits(station_category_id, steps) AS (
    VALUES ('101', [20, 40, 50, 100]), ('102', [40, 90, 120, 230]), ('103', [50, 100, 130, 240]), ('104', [10, 20, 25, 50])
), levels AS (
    SELECT ds, station_id, station_category_id, hour, 1 + len(list_filter(steps, lambda x: value > x)) AS level
    FROM hourly JOIN limits USING (station_category_id)
), indexes AS (
    SELECT ds, station_id, hour, max(level) AS index FROM levels GROUP BY ALL
), days AS (
    SELECT ds, station_id, max(index) AS worst_index,
           [count(*) FILTER (index = 1), count(*) FILTER (index = 2), count(*) FILTER (index = 3),
            count(*) FILTER (index = 4), count(*) FILTER (index = 5)] AS hours_by_index
    FROM indexes GROUP BY ALL
)
SELECT ds, station_id, worst_index, list_sort(list(DISTINCT station_category_id)) AS worst_categories, hours_by_index
FROM days JOIN levels USING (ds, station_id)
WHERE level = worst_index
GROUP BY ds, station_id, worst_index, hours_by_index
