-- Run dates landed more than once and how the last landing changed their points.
WITH per AS (
    SELECT ds, min(landed_at) AS f, max(landed_at) AS l, count(DISTINCT landed_at) AS n
    FROM raw_readings GROUP BY ds HAVING count(DISTINCT landed_at) >= 2
), row_counts AS (
    SELECT r.ds, count(*) FILTER (WHERE r.landed_at = per.f) AS rf, count(*) FILTER (WHERE r.landed_at = per.l) AS rl
    FROM raw_readings r JOIN per ON per.ds = r.ds GROUP BY r.ds
), tagged AS (
    SELECT r.ds, CASE WHEN r.landed_at = per.f THEN 1 ELSE 2 END AS role, r.timeseriesdata_id AS id,
           unnest(r."values") AS p
    FROM raw_readings r JOIN per ON per.ds = r.ds
    WHERE r.landed_at = per.f OR r.landed_at = per.l
), keyed AS (
    SELECT ds, role, id, p.timestamp AS ts, max(p.value) AS v FROM tagged GROUP BY ds, role, id, p.timestamp
), changes AS (
    SELECT l.ds, count(*) FILTER (WHERE f.ts IS NULL) AS added,
           count(*) FILTER (WHERE f.ts IS NOT NULL AND f.v IS DISTINCT FROM l.v) AS revised
    FROM (SELECT * FROM keyed WHERE role = 2) l
    LEFT JOIN (SELECT * FROM keyed WHERE role = 1) f ON f.ds = l.ds AND f.id = l.id AND f.ts = l.ts
    GROUP BY l.ds
)
SELECT per.ds, per.f AS first_landed_at, per.l AS last_landed_at, per.n AS landings,
       rc.rf AS rows_first, rc.rl AS rows_last,
       coalesce(c.added, 0) AS points_added, coalesce(c.revised, 0) AS values_revised
FROM per JOIN row_counts rc ON rc.ds = per.ds LEFT JOIN changes c ON c.ds = per.ds
