-- Stored details responses per UTC day and outcome kind, with how many are usable.
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses),
k AS (
  SELECT place_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
    CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
         WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
         WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(j, '$.status'), 'NO_STATUS') END AS kind,
    coalesce(http_status < 400 AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'OK'
             AND json_type(j, '$.result') = 'OBJECT', false) AS usable
  FROM r
)
SELECT fetch_date, kind, count(*) AS responses, count(DISTINCT place_id) AS places,
  count(*) FILTER (WHERE usable) AS usable
FROM k GROUP BY ALL
