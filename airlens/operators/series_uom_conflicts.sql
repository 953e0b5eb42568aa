-- Categories whose series report in more than one unit.
WITH s AS (
    SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS sid, uom FROM series_catalog WHERE CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END IS NOT NULL
), cats AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(e.key), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.key) AS INTEGER) END AS sid, e.value['category'].id AS category_id
    FROM (SELECT unnest(map_entries(properties.timeseries)) AS e FROM station_catalog)
    WHERE CASE WHEN regexp_full_match(trim(e.key), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.key) AS INTEGER) END IS NOT NULL
)
SELECT category_id, list_sort(list(DISTINCT uom) FILTER (WHERE uom IS NOT NULL)) AS units,
       count(DISTINCT s.sid) AS series
FROM s JOIN cats ON cats.sid = s.sid
GROUP BY category_id
HAVING count(DISTINCT uom) >= 2
