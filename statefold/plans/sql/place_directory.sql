-- Every place reached by a kept top-five hit, with reach and whether usable details exist.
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
),
dl AS (
  SELECT place_id,
    coalesce(http_status < 400 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
             AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.status') = 'OK'
             AND json_type(CASE WHEN json_valid(body) THEN body END, '$.result') = 'OBJECT', false) AS usable
  FROM details_responses
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT h.place_id, count(*) AS hits, count(DISTINCT h.query_id) AS queries, coalesce(any_value(d.usable), false) AS has_details
FROM hits h LEFT JOIN dl d USING (place_id)
WHERE h.place_id IS NOT NULL AND h.place_id <> ''
GROUP BY h.place_id
