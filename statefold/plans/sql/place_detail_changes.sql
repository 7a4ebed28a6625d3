-- Per place, the flat columns that differ (null-safe) between its two latest usable details responses.
WITH usable AS (
  SELECT place_id, response_id, fetched_at, j,
    row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) AS recency
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM details_responses)
  WHERE http_status < 400 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.status') = 'OK' AND json_type(j, '$.result') = 'OBJECT'
), flat AS (
  SELECT place_id, recency, response_id, fetched_at,
    coalesce(json_extract_string(j, '$.result.name'), 'N/A') AS Name,
    coalesce(json_extract_string(j, '$.result.place_id'), 'N/A') AS result_place_id, -- DuckDB names ignore case
    coalesce(json_extract_string(j, '$.result.formatted_address'), 'N/A') AS Address,
    coalesce(json_extract_string(j, '$.result.formatted_phone_number'), 'N/A') AS Phone,
    coalesce(json_extract_string(j, '$.result.website'), 'N/A') AS Website,
    TRY_CAST(json_extract_string(j, '$.result.rating') AS DOUBLE) AS Rating,
    TRY_CAST(json_extract_string(j, '$.result.user_ratings_total') AS BIGINT) AS Total_Ratings,
    coalesce(json_extract_string(j, '$.result.business_status'), 'N/A') AS Business_Status,
    coalesce(array_to_string(json_extract_string(j, '$.result.types[*]'), ', '), '') AS Types,
    TRY_CAST(json_extract_string(j, '$.result.geometry.location.lat') AS DOUBLE) AS Latitude,
    TRY_CAST(json_extract_string(j, '$.result.geometry.location.lng') AS DOUBLE) AS Longitude
  FROM usable WHERE recency <= 2
), pairs AS (
  SELECT l.place_id,
    l.response_id AS latest_response_id, l.fetched_at AS latest_fetched_at,
    p.response_id AS previous_response_id, p.fetched_at AS previous_fetched_at,
    list_filter([
      CASE WHEN l.Name IS DISTINCT FROM p.Name THEN 'Name' END,
      CASE WHEN l.result_place_id IS DISTINCT FROM p.result_place_id THEN 'Place_ID' END,
      CASE WHEN l.Address IS DISTINCT FROM p.Address THEN 'Address' END,
      CASE WHEN l.Phone IS DISTINCT FROM p.Phone THEN 'Phone' END,
      CASE WHEN l.Website IS DISTINCT FROM p.Website THEN 'Website' END,
      CASE WHEN l.Rating IS DISTINCT FROM p.Rating THEN 'Rating' END,
      CASE WHEN l.Total_Ratings IS DISTINCT FROM p.Total_Ratings THEN 'Total_Ratings' END,
      CASE WHEN l.Business_Status IS DISTINCT FROM p.Business_Status THEN 'Business_Status' END,
      CASE WHEN l.Types IS DISTINCT FROM p.Types THEN 'Types' END,
      CASE WHEN l.Latitude IS DISTINCT FROM p.Latitude THEN 'Latitude' END,
      CASE WHEN l.Longitude IS DISTINCT FROM p.Longitude THEN 'Longitude' END
    ], lambda x: x IS NOT NULL) AS changed_fields
  FROM flat l JOIN flat p ON l.place_id = p.place_id AND l.recency = 1 AND p.recency = 2
)
SELECT * FROM pairs WHERE len(changed_fields) > 0
