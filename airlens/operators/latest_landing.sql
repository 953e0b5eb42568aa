-- Rows of each run date's most recent landing.
SELECT r.* FROM raw_readings r
JOIN (SELECT ds, max(landed_at) AS landed_at FROM raw_readings GROUP BY ds) l
  ON r.ds = l.ds AND r.landed_at = l.landed_at
