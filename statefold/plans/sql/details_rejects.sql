-- Places whose latest details response is not usable, with kind and reason.
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j,
    coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj FROM details_responses
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
k AS (
  SELECT *,
    CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
         WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
         WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT is_obj THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(j, '$.status'), 'NO_STATUS') END AS kind,
    coalesce(http_status < 400 AND is_obj AND json_extract_string(j, '$.status') = 'OK'
             AND json_type(j, '$.result') = 'OBJECT', false) AS usable
  FROM latest
)
SELECT place_id, response_id, kind,
  coalesce(CASE WHEN is_obj AND json_type(j, '$.error_message') = 'VARCHAR' AND json_extract_string(j, '$.error_message') <> ''
                THEN json_extract_string(j, '$.error_message') END, kind) AS reason
FROM k WHERE NOT usable
