-- Each series' embedded station against the catalog stations listing it.
WITH s AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS timeseries_id, station.properties.id AS series_station_id
    FROM series_catalog WHERE CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END IS NOT NULL
), listed AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(k), '[+-]?[0-9]+') THEN TRY_CAST(trim(k) AS INTEGER) END AS tid, sid
    FROM (SELECT properties.id AS sid, unnest(map_keys(properties.timeseries)) AS k FROM station_catalog)
    WHERE CASE WHEN regexp_full_match(trim(k), '[+-]?[0-9]+') THEN TRY_CAST(trim(k) AS INTEGER) END IS NOT NULL AND sid IS NOT NULL
), ids AS (
    SELECT tid, list_sort(list(sid)) AS l FROM listed GROUP BY tid
)
SELECT s.timeseries_id, s.series_station_id, coalesce(ids.l, CAST([] AS BIGINT[])) AS catalog_station_ids,
       CASE WHEN ids.l IS NULL THEN 'missing'
            WHEN len(ids.l) = 1 AND ids.l[1] = s.series_station_id THEN 'agree'
            ELSE 'disagree' END AS status
FROM s LEFT JOIN ids ON ids.tid = s.timeseries_id
