-- The first hit of each ok latest search joined to its place's latest usable details (9 columns).
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
ok AS (
  SELECT query_id, json_extract_string(j, '$.results[0].place_id') AS place_id FROM latest
  WHERE failure_kind IS NULL AND http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.results') = 'ARRAY'
    AND json_array_length(j, '$.results') > 0
),
dl AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
usable AS (
  SELECT * FROM dl
  WHERE http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.result') = 'OBJECT'
)
SELECT h.query_id,
  coalesce(json_extract_string(d.j, '$.result.name'), 'N/A') AS Name,
  coalesce(json_extract_string(d.j, '$.result.place_id'), 'N/A') AS Place_ID,
  coalesce(json_extract_string(d.j, '$.result.formatted_address'), 'N/A') AS Address,
  coalesce(json_extract_string(d.j, '$.result.formatted_phone_number'), 'N/A') AS Phone,
  coalesce(json_extract_string(d.j, '$.result.website'), 'N/A') AS Website,
  coalesce(json_extract_string(d.j, '$.result.business_status'), 'N/A') AS Business_Status,
  coalesce(array_to_string(json_extract_string(d.j, '$.result.types[*]'), ', '), '') AS Types,
  TRY_CAST(json_extract_string(d.j, '$.result.geometry.location.lat') AS DOUBLE) AS Latitude,
  TRY_CAST(json_extract_string(d.j, '$.result.geometry.location.lng') AS DOUBLE) AS Longitude
FROM ok h JOIN usable d ON d.place_id = h.place_id
WHERE h.place_id IS NOT NULL AND h.place_id <> ''
