-- What was asked for, answered and lost per run date of the readings responses.
WITH responses AS (
    SELECT DISTINCT * FROM readings_responses
), usable AS (
    SELECT response_id, ds, CAST(body AS JSON) AS body FROM responses WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), answers AS (
    SELECT ds, k, CAST(json_array_length(body, '$."' || k || '"."values"') AS BIGINT) AS points
    FROM (SELECT ds, body, unnest(json_keys(body)) AS k FROM usable)
), asked AS (
    SELECT DISTINCT ds, unnest(requested_ids) AS k FROM responses
)
SELECT r.ds, count(*) AS responses, count(*) - (SELECT count(*) FROM usable u WHERE u.ds = r.ds) AS unusable_responses,
       (SELECT count(*) FROM asked a WHERE a.ds = r.ds AND a.k IS NOT NULL) AS requested_series,
       (SELECT count(*) FROM asked a WHERE a.ds = r.ds AND a.k IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM answers w WHERE w.ds = a.ds AND w.k = a.k)) AS unanswered_series,
       (SELECT CAST(coalesce(sum(points), 0) AS BIGINT) FROM answers w WHERE w.ds = r.ds) AS landed_points
FROM responses r GROUP BY r.ds
