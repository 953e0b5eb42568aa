-- Versions of every series over the catalog snapshots, with the dates they were valid.
WITH calendar AS (
    SELECT snapshot_ds, row_number() OVER (ORDER BY snapshot_ds) AS n, lead(snapshot_ds) OVER (ORDER BY snapshot_ds) AS following
    FROM (SELECT DISTINCT snapshot_ds FROM series_snapshots)
), listed AS (
    SELECT DISTINCT s.id AS series_id, s.label AS series_label, s.uom, s.station.properties.id AS station_id,
           s.station.properties.label AS station_label, c.*
    FROM series_snapshots s JOIN calendar c ON c.snapshot_ds = s.snapshot_ds
), marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY series_id, series_label, uom, station_id, station_label ORDER BY n) AS version
    FROM listed
)
SELECT series_id, series_label, uom, station_id, station_label, min(snapshot_ds) AS valid_from,
       nullif(max(coalesce(following, '9')), '9') AS valid_to
FROM marked GROUP BY series_id, series_label, uom, station_id, station_label, version
