-- Queries without any stored search response, as the requests still to send.
SELECT query_id, query,
  list_sort(list_transform(list_filter(map_entries(coalesce(params, MAP {})), lambda e: e.key <> 'key'),
                           lambda e: e.key || '=' || coalesce(e.value, ''))) AS params
FROM place_queries
WHERE query_id NOT IN (SELECT query_id FROM search_responses)
