-- Stored details responses per UTC hour and outcome kind, with how many are usable.
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start,
  CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
       WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
       WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
       WHEN http_status >= 400 THEN 'HTTP_ERROR'
       WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'JSON_ERROR'
       ELSE coalesce(json_extract_string(j, '$.status'), 'NO_STATUS') END AS kind,
  count(*) AS responses,
  count(*) FILTER (WHERE coalesce(http_status < 400 AND json_type(j) = 'OBJECT'
                   AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.result') = 'OBJECT', false)) AS usable
FROM r GROUP BY ALL
