-- Kept top-five hits whose place has no usable latest details response, with the reason.
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
ok AS (
  SELECT query_id, j, json_array_length(j, '$.results') AS n FROM latest
  WHERE failure_kind IS NULL AND http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.results') = 'ARRAY'
    AND json_array_length(j, '$.results') > 0
),
hits AS (
  SELECT query_id, CAST(i + 1 AS BIGINT) AS rank, json_extract_string(j, '$.results[' || i || '].place_id') AS place_id
  FROM ok, range(0, CAST(least(n, 5) AS BIGINT)) AS r(i)
),
dl AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS dj FROM details_responses
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
judged AS (
  SELECT place_id,
    coalesce(http_status < 400 AND json_type(dj) = 'OBJECT' AND json_extract_string(dj, '$.status') = 'OK'
             AND json_type(dj, '$.result') = 'OBJECT', false) AS usable,
    coalesce(CASE WHEN json_type(dj) = 'OBJECT' AND json_type(dj, '$.error_message') = 'VARCHAR'
                       AND json_extract_string(dj, '$.error_message') <> '' THEN json_extract_string(dj, '$.error_message') END,
      CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
           WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
           WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
           WHEN http_status >= 400 THEN 'HTTP_ERROR'
           WHEN NOT coalesce(json_type(dj) = 'OBJECT', false) THEN 'JSON_ERROR'
           ELSE coalesce(json_extract_string(dj, '$.status'), 'NO_STATUS') END) AS reason
  FROM dl
)
SELECT h.query_id, h.rank, h.place_id, coalesce(d.reason, 'not_fetched') AS reason
FROM hits h LEFT JOIN judged d USING (place_id)
WHERE h.place_id IS NOT NULL AND h.place_id <> '' AND NOT coalesce(d.usable, false)
