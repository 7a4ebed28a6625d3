-- Per query whose latest search response is ok: hits found and hits to detail.
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
ok AS (
  SELECT query_id, json_array_length(j, '$.results') AS n FROM latest
  WHERE failure_kind IS NULL AND http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.results') = 'ARRAY'
    AND json_array_length(j, '$.results') > 0
)
SELECT query_id, CAST(n AS BIGINT) AS found, CAST(least(n, 5) AS BIGINT) AS to_process FROM ok
