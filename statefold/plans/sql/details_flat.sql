-- Each place's latest details response, when usable, as the 11 flat columns.
WITH latest AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT place_id AS requested_place_id,
  coalesce(json_extract_string(j, '$.result.name'), 'N/A') AS Name,
  coalesce(json_extract_string(j, '$.result.place_id'), 'N/A') AS Place_ID,
  coalesce(json_extract_string(j, '$.result.formatted_address'), 'N/A') AS Address,
  coalesce(json_extract_string(j, '$.result.formatted_phone_number'), 'N/A') AS Phone,
  coalesce(json_extract_string(j, '$.result.website'), 'N/A') AS Website,
  TRY_CAST(json_extract_string(j, '$.result.rating') AS DOUBLE) AS Rating,
  TRY_CAST(json_extract_string(j, '$.result.user_ratings_total') AS BIGINT) AS Total_Ratings,
  coalesce(json_extract_string(j, '$.result.business_status'), 'N/A') AS Business_Status,
  coalesce(array_to_string(json_extract_string(j, '$.result.types[*]'), ', '), '') AS Types,
  TRY_CAST(json_extract_string(j, '$.result.geometry.location.lat') AS DOUBLE) AS Latitude,
  TRY_CAST(json_extract_string(j, '$.result.geometry.location.lng') AS DOUBLE) AS Longitude
FROM latest
WHERE http_status < 400 AND json_type(j) = 'OBJECT'
  AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.result') = 'OBJECT'
