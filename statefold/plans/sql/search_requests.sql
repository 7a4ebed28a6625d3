-- Distinct search requests: query text plus sorted 'name=value' parameters other than the key.
WITH r AS (
  SELECT query_id, query,
    list_sort(list_transform(list_filter(map_entries(coalesce(params, MAP {})), lambda e: e.key <> 'key'),
                             lambda e: e.key || '=' || coalesce(e.value, ''))) AS params
  FROM place_queries
)
SELECT query, params, count(*) AS queries, min(query_id) AS first_query_id FROM r GROUP BY query, params
