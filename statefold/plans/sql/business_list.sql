-- Every business that a query found, over all its place ids.
WITH RECURSIVE defaults AS (
  SELECT 'name,formatted_address,geometry,rating,user_ratings_total,website,formatted_phone_number,business_status,place_id,type' AS mask
),
parsed AS (
  SELECT d.*, CASE WHEN json_valid(body) THEN body END AS j, string_split(coalesce(nullif(fields, ''), defaults.mask), ',') AS names
  FROM details_responses d, defaults
),
asked AS (
  SELECT place_id, fetched_at, response_id, names, json_extract(j, '$.result') AS r FROM parsed
  WHERE failure_kind IS NULL AND http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.result') = 'OBJECT'
),
links AS (
  SELECT place_id AS a, coalesce(nullif(r->>'$.place_id', ''), place_id) AS b FROM asked
  UNION SELECT coalesce(nullif(r->>'$.place_id', ''), place_id), place_id FROM asked
  UNION SELECT place_id, place_id FROM asked
),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
member AS (SELECT a AS id, min(b) AS business_id FROM reach GROUP BY a),
answer AS (
  SELECT query_id, CASE WHEN json_valid(body) THEN body END AS j, http_status, failure_kind FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
hit AS (
  SELECT query_id, unnest(list_slice(CAST(json_extract(j, '$.results') AS JSON[]), 1, 5))->>'$.place_id' AS id FROM answer
  WHERE failure_kind IS NULL AND http_status < 400 AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'OK'
    AND json_type(j, '$.results') = 'ARRAY'
),
found AS (SELECT business_id, count(DISTINCT query_id) AS queries FROM hit JOIN member USING (id) GROUP BY business_id),
newest AS (
  SELECT business_id, CASE WHEN name = 'types' THEN 'type' ELSE name END AS field, r
  FROM (SELECT business_id, fetched_at, response_id, r, unnest(names) AS name FROM asked JOIN member ON place_id = id)
  QUALIFY row_number() OVER (PARTITION BY business_id, field ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT business_id, (SELECT list_sort(list(id)) FROM member m WHERE m.business_id = newest.business_id) AS place_ids,
  any_value(queries) AS queries,
  coalesce(max(r->>'$.name') FILTER (WHERE field = 'name'), 'N/A') AS Name,
  coalesce(max(r->>'$.place_id') FILTER (WHERE field = 'place_id'), 'N/A') AS current_place_id,
  coalesce(max(r->>'$.formatted_address') FILTER (WHERE field = 'formatted_address'), 'N/A') AS Address,
  coalesce(max(r->>'$.formatted_phone_number') FILTER (WHERE field = 'formatted_phone_number'), 'N/A') AS Phone,
  coalesce(max(r->>'$.website') FILTER (WHERE field = 'website'), 'N/A') AS Website,
  CAST(max(r->>'$.rating') FILTER (WHERE field = 'rating') AS DOUBLE) AS Rating,
  CAST(max(r->>'$.user_ratings_total') FILTER (WHERE field = 'user_ratings_total') AS BIGINT) AS Total_Ratings,
  coalesce(max(r->>'$.business_status') FILTER (WHERE field = 'business_status'), 'N/A') AS Business_Status,
  coalesce(max(array_to_string(r->>'$.types[*]', ', ')) FILTER (WHERE field = 'type'), '') AS Types,
  CAST(max(r->>'$.geometry.location.lat') FILTER (WHERE field = 'geometry') AS DOUBLE) AS Latitude,
  CAST(max(r->>'$.geometry.location.lng') FILTER (WHERE field = 'geometry') AS DOUBLE) AS Longitude
FROM newest JOIN found USING (business_id)
GROUP BY business_id
