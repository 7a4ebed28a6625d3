-- Per query: distinct stored search attempts, first and last fetch and how each ended.
WITH r AS (
  SELECT DISTINCT * FROM search_responses
),
k AS (
  SELECT query_id, response_id, fetched_at,
    CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
         WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
         WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.status'), 'NO_STATUS') END AS kind
  FROM r
),
per_query AS (
  SELECT query_id, count(*) AS attempts,
    arg_min(fetched_at, (fetched_at, response_id)) AS first_fetched_at,
    arg_max(fetched_at, (fetched_at, response_id)) AS last_fetched_at,
    arg_min(kind, (fetched_at, response_id)) AS first_kind,
    arg_max(kind, (fetched_at, response_id)) AS last_kind
  FROM k GROUP BY query_id
)
SELECT q.query_id, coalesce(p.attempts, 0) AS attempts, p.first_fetched_at, p.last_fetched_at, p.first_kind, p.last_kind
FROM place_queries q LEFT JOIN per_query p USING (query_id)
