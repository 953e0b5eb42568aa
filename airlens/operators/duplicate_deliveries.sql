-- Repeated batches per run date and repeated or conflicting points in its latest landing.
WITH latest AS (
    SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds
), batches AS (
    SELECT r.* FROM raw_readings r JOIN latest l ON r.ds = l.ds AND r.landed_at = l.landed_at
),
dup_rows AS (
    SELECT ds, sum(n - 1) AS duplicate_rows
    FROM (SELECT ds, landed_at, timeseriesdata_id, "values", count(*) AS n FROM raw_readings GROUP BY ALL)
    GROUP BY ds
), pts AS (
    SELECT ds, timeseriesdata_id, p.timestamp AS ts, p.value AS v
    FROM (SELECT ds, timeseriesdata_id, unnest("values") AS p FROM batches)
), keys AS (
    SELECT ds, timeseriesdata_id, ts, count(*) AS n,
           count(DISTINCT CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' ELSE CAST(v AS VARCHAR) END) AS nv
    FROM pts GROUP BY ALL
), dup_points AS (
    SELECT ds, sum(n) - count(*) AS duplicate_points, count(*) FILTER (WHERE nv > 1) AS conflicting_points
    FROM keys GROUP BY ds
)
SELECT r.ds, r.duplicate_rows, coalesce(p.duplicate_points, 0) AS duplicate_points,
       coalesce(p.conflicting_points, 0) AS conflicting_points
FROM dup_rows r LEFT JOIN dup_points p ON p.ds = r.ds
