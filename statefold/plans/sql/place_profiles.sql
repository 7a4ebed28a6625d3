-- Every place's details, each field from the newest usable response whose mask names it.
WITH defaults AS (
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
newest AS (
  SELECT place_id, CASE WHEN name = 'types' THEN 'type' ELSE name END AS field, r
  FROM (SELECT place_id, fetched_at, response_id, r, unnest(names) AS name FROM asked)
  QUALIFY row_number() OVER (PARTITION BY place_id, field ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT place_id,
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
  CAST(max(r->>'$.geometry.location.lng') FILTER (WHERE field = 'geometry') AS DOUBLE) AS Longitude,
  (SELECT list_filter(string_split(defaults.mask, ','), lambda n: NOT list_contains(held.names, n) AND NOT (n = 'type' AND list_contains(held.names, 'types'))) FROM defaults) AS unrequested
FROM newest JOIN (SELECT place_id, flatten(list(names)) AS names FROM asked GROUP BY place_id) held USING (place_id)
GROUP BY place_id, held.names
