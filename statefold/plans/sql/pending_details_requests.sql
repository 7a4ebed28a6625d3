-- Place ids of kept top-five hits with no stored details response, each once.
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
  SELECT query_id, json_extract_string(j, '$.results[' || i || '].place_id') AS place_id
  FROM ok, range(0, CAST(least(n, 5) AS BIGINT)) AS r(i)
)
SELECT place_id,
  'name,formatted_address,geometry,rating,user_ratings_total,website,formatted_phone_number,business_status,place_id,type' AS fields,
  count(DISTINCT query_id) AS queries
FROM hits
WHERE place_id IS NOT NULL AND place_id <> '' AND place_id NOT IN (SELECT place_id FROM details_responses)
GROUP BY place_id
