-- Each query's latest search response routed to ok, zero results or error.
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
k AS (
  SELECT query_id, response_id, j,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
         WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
         WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(j, '$.status'), 'NO_STATUS') END AS kind
  FROM latest
),
o AS (
  SELECT *,
    CASE WHEN kind = 'OK' AND is_obj AND json_type(j, '$.results') = 'ARRAY' AND json_array_length(j, '$.results') > 0 THEN 'ok'
         WHEN kind = 'ZERO_RESULTS' THEN 'zero' ELSE 'error' END AS outcome
  FROM k
)
SELECT query_id, response_id, kind, outcome,
  CASE WHEN outcome = 'error' THEN
    coalesce(CASE WHEN is_obj AND json_type(j, '$.error_message') = 'VARCHAR' AND json_extract_string(j, '$.error_message') <> ''
                  THEN json_extract_string(j, '$.error_message') END, kind) END AS reason
FROM o
