-- Requests whose latest response failed, with the unbroken run of failures that ends with it.
WITH calls AS (
  SELECT DISTINCT 'search' AS stage, CAST(query_id AS VARCHAR) AS request_key, response_id, fetched_at, http_status, failure_kind, body
  FROM search_responses
  UNION ALL
  SELECT 'details', place_id, response_id, fetched_at, http_status, failure_kind, body FROM details_responses
),
kinds AS (
  SELECT stage, request_key, response_id, fetched_at,
    CASE WHEN failure_kind IS NOT NULL THEN upper(failure_kind) || '_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT coalesce(json_valid(body), false) THEN 'JSON_ERROR'
         WHEN json_type(body) <> 'OBJECT' THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(body, '$.status'), 'NO_STATUS') END AS kind
  FROM calls
),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT (kind LIKE '%\_ERROR' ESCAPE '\' OR kind = 'OVER_QUERY_LIMIT'))
      OVER (PARTITION BY stage, request_key ORDER BY fetched_at DESC, response_id DESC) AS answers_since
  FROM kinds
)
SELECT stage, request_key, arg_max(kind, (fetched_at, response_id)) AS kind, count(*) AS failures,
  min(fetched_at) AS failing_since, max(fetched_at) AS last_tried_at
FROM runs WHERE answers_since = 0 GROUP BY stage, request_key
