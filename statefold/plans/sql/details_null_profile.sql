-- How often each flattened details column is filled, over places with a usable latest response.
WITH flat AS (
  SELECT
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
  FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
  )
  WHERE http_status < 400 AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'OK'
    AND json_type(j, '$.result') = 'OBJECT'
),
m AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE Name = 'N/A') AS Name, count(*) FILTER (WHERE Place_ID = 'N/A') AS Place_ID,
    count(*) FILTER (WHERE Address = 'N/A') AS Address, count(*) FILTER (WHERE Phone = 'N/A') AS Phone,
    count(*) FILTER (WHERE Website = 'N/A') AS Website, count(*) FILTER (WHERE Rating IS NULL) AS Rating,
    count(*) FILTER (WHERE Total_Ratings IS NULL) AS Total_Ratings,
    count(*) FILTER (WHERE Business_Status = 'N/A') AS Business_Status, count(*) FILTER (WHERE Types = '') AS Types,
    count(*) FILTER (WHERE Latitude IS NULL) AS Latitude, count(*) FILTER (WHERE Longitude IS NULL) AS Longitude
  FROM flat
)
SELECT column_name, total_rows, total_rows - missing AS filled, missing
FROM (UNPIVOT m ON Name, Place_ID, Address, Phone, Website, Rating, Total_Ratings, Business_Status, Types, Latitude, Longitude
      INTO NAME column_name VALUE missing)
