-- Distinct stored search responses per UTC day and outcome kind.
WITH r AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses),
k AS (
  SELECT query_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
    CASE WHEN failure_kind = 'connection' THEN 'CONNECTION_ERROR'
         WHEN failure_kind = 'timeout' THEN 'TIMEOUT_ERROR'
         WHEN failure_kind = 'request' THEN 'REQUEST_ERROR'
         WHEN http_status >= 400 THEN 'HTTP_ERROR'
         WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'JSON_ERROR'
         ELSE coalesce(json_extract_string(j, '$.status'), 'NO_STATUS') END AS kind
  FROM r
)
SELECT fetch_date, kind, count(*) AS responses, count(DISTINCT query_id) AS queries FROM k GROUP BY ALL
