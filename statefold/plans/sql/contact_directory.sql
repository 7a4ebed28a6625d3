-- Every distinct landed contact line, cleaned like the master's contact fields.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
lines AS (SELECT DISTINCT * FROM contact_rows),
cells AS (
  SELECT l.export_id, l.row_ord, trim(l.state_id, ws.chars) AS sid_t, col, raw,
    raw IS NULL OR raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
    trim(regexp_replace(raw, '<[^>]*>', '', 'g'), ws.chars) AS stripped
  FROM lines l, ws,
  LATERAL (VALUES ('first_name', l.first_name), ('last_name', l.last_name), ('organization_name', l.organization_name),
                  ('phone', l.phone), ('email', l.email), ('website_url', l.website_url), ('address', l.address),
                  ('city', l.city), ('zip', l.zip)) AS v(col, raw)
),
wide AS (
  SELECT export_id, row_ord, any_value(sid_t) AS sid_t,
    max(CASE WHEN missing THEN 'Not Specified' ELSE raw END) FILTER (WHERE col = 'first_name') AS Contact_First_Name,
    max(CASE WHEN missing THEN 'Not Specified' ELSE raw END) FILTER (WHERE col = 'last_name') AS Contact_Last_Name,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'organization_name') AS Contact_Organization_Name,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'phone') AS Contact_Phone,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'email') AS Contact_Email,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'website_url') AS Contact_Website_URL,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'address') AS Contact_Address,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'city') AS Contact_City,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'zip') AS Contact_Zip
  FROM cells GROUP BY export_id, row_ord
)
SELECT export_id, row_ord,
  coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
       coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS state_key,
  Contact_First_Name, Contact_Last_Name, Contact_Organization_Name, Contact_Phone, Contact_Email,
  Contact_Website_URL, Contact_Address, Contact_City, Contact_Zip
FROM wide
