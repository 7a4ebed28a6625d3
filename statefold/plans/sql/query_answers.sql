-- Every query with the latest response stored for any query with the same text and parameters.
WITH requests AS (
  SELECT query_id, query,
    list_sort(list_transform(list_filter(map_entries(coalesce(params, MAP {})), lambda e: e.key <> 'key'),
                             lambda e: e.key || '=' || coalesce(e.value, ''))) AS params
  FROM place_queries
),
answers AS (
  SELECT q.query, q.params, r.*, CASE WHEN json_valid(r.body) THEN r.body END AS j
  FROM search_responses r JOIN requests q USING (query_id)
  QUALIFY row_number() OVER (PARTITION BY q.query, q.params ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
)
SELECT q.query_id, a.response_id, a.query_id AS sent_query_id,
  CASE WHEN a.response_id IS NULL THEN 'pending'
       WHEN a.failure_kind IS NOT NULL OR a.http_status >= 400 OR coalesce(json_type(a.j), '') <> 'OBJECT' THEN 'error'
       WHEN json_extract_string(a.j, '$.status') = 'ZERO_RESULTS' THEN 'zero'
       WHEN json_extract_string(a.j, '$.status') = 'OK' AND json_array_length(a.j, '$.results') > 0 THEN 'ok'
       ELSE 'error' END AS outcome
FROM requests q LEFT JOIN answers a ON q.query IS NOT DISTINCT FROM a.query AND q.params = a.params
