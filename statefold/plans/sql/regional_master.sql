-- The 26-column master table for each source's newest complete export.
-- Whitespace is Unicode White_Space plus U+001C..U+001F; missing text is
-- null, '' or one of the export null tokens.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
entries AS (
  SELECT export_id,
         arg_max(source, landed_at) AS source,
         arg_max(export_month, landed_at) AS export_month,
         max(landed_at) AS landed_at,
         arg_max(members, landed_at) AS members,
         bool_or(list_contains(keyless_members, 'program.csv')) AS kl_program,
         bool_or(list_contains(keyless_members, 'state_info_content.csv')) AS kl_info,
         bool_or(list_contains(keyless_members, 'contact.csv')) AS kl_contact
  FROM exports GROUP BY export_id
),
chosen AS (
  SELECT * FROM entries
  WHERE list_contains(members, 'program.csv') AND list_contains(members, 'state_info_content.csv')
    AND list_contains(members, 'contact.csv')
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY export_month DESC, landed_at DESC, export_id ASC) = 1
),
lookup_t AS (
  SELECT c.*, trim(state_id, ws.chars) AS sid_t, trim(county, ws.chars) AS county_t, trim(state, ws.chars) AS state_t,
         trim(fips, ws.chars) AS fips_t
  FROM county_lookup c, ws
),
lookup_n AS (
  SELECT *,
    CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
      coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
               CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT))
    END AS sid
  FROM lookup_t
),
spine AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS ID, sid AS State_ID,
    CASE WHEN county IS NULL OR county IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN 'Not Specified'
         ELSE array_to_string(list_transform(regexp_extract_all(county_t, '(\p{L}+|\P{L}+)'),
              lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS County,
    CASE WHEN fips IS NULL OR fips IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN ''
         WHEN length(fips_t) >= 5 THEN fips_t
         WHEN fips_t[1] IN ('-', '+') THEN fips_t[1] || lpad(fips_t[2:], 4, '0')
         ELSE lpad(fips_t, 5, '0') END AS FIPS,
    CASE WHEN state IS NULL OR state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN 'Not Specified'
         ELSE array_to_string(list_transform(regexp_extract_all(state_t, '(\p{L}+|\P{L}+)'),
              lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS State,
    CASE WHEN is_appalachian IS NULL OR is_appalachian IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN 'Not Specified' ELSE is_appalachian END AS Is_Appalachian
  FROM lookup_n WHERE sid IS NOT NULL
),
keyed_program AS (
  SELECT p.*, trim(p.state_id, ws.chars) AS sid_t FROM program_rows p, ws
),
first_program AS (
  SELECT export_id, k, name, code, websiteurl, summary, administrator, fundingsource, budget FROM (
    SELECT *, coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
                    coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                             CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS k
    FROM keyed_program
  ) QUALIFY row_number() OVER (PARTITION BY export_id, k ORDER BY row_ord) = 1
),
keyed_info AS (
  SELECT s.*, trim(s.state_id, ws.chars) AS sid_t FROM state_info_rows s, ws
),
first_info AS (
  SELECT export_id, k, introduction, history, renewable_portfolio_standard, organizations FROM (
    SELECT *, coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
                    coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                             CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS k
    FROM keyed_info
  ) QUALIFY row_number() OVER (PARTITION BY export_id, k ORDER BY row_ord) = 1
),
keyed_contact AS (
  SELECT c.*, trim(c.state_id, ws.chars) AS sid_t FROM contact_rows c, ws
),
first_contact AS (
  SELECT export_id, k, first_name, last_name, organization_name, phone, email, website_url, address, city, zip FROM (
    SELECT *, coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
                    coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                             CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS k
    FROM keyed_contact
  ) QUALIFY row_number() OVER (PARTITION BY export_id, k ORDER BY row_ord) = 1
),
joined AS (
  SELECT e.export_id, e.kl_program, e.kl_info, e.kl_contact, s.*,
         p.name, p.code, p.websiteurl, p.summary, p.administrator, p.fundingsource, p.budget,
         i.introduction, i.history, i.renewable_portfolio_standard, i.organizations,
         c.first_name, c.last_name, c.organization_name, c.phone, c.email, c.website_url, c.address, c.city, c.zip,
         p.k IS NOT NULL AS has_program, i.k IS NOT NULL AS has_info, c.k IS NOT NULL AS has_contact
  FROM chosen e CROSS JOIN spine s
  LEFT JOIN first_program p ON p.export_id = e.export_id AND p.k = s.State_ID
  LEFT JOIN first_info i ON i.export_id = e.export_id AND i.k = s.State_ID
  LEFT JOIN first_contact c ON c.export_id = e.export_id AND c.k = s.State_ID
),
cells AS (
  -- one row per (master row, source column) with the raw value and its treatment
  SELECT j.export_id, j.ID, col, raw, how, kl
  FROM joined j, ws,
  LATERAL (VALUES
    ('Program_Name', j.name, 'raw', j.kl_program), ('Code', j.code, 'raw', j.kl_program),
    ('Program_Website_URL', j.websiteurl, 'text', j.kl_program), ('Program_Summary', j.summary, 'text', j.kl_program),
    ('Administrator', j.administrator, 'text', j.kl_program), ('Funding_Source', j.fundingsource, 'text', j.kl_program),
    ('Budget', j.budget, 'amount', j.kl_program),
    ('State_Info_Intro', j.introduction, 'text', j.kl_info), ('State_Info_History', j.history, 'text', j.kl_info),
    ('Renewable_Portfolio_Standard', j.renewable_portfolio_standard, 'text', j.kl_info),
    ('Organizations', j.organizations, 'text', j.kl_info),
    ('Contact_First_Name', j.first_name, 'raw', j.kl_contact), ('Contact_Last_Name', j.last_name, 'raw', j.kl_contact),
    ('Contact_Organization_Name', j.organization_name, 'text', j.kl_contact), ('Contact_Phone', j.phone, 'text', j.kl_contact),
    ('Contact_Email', j.email, 'text', j.kl_contact), ('Contact_Website_URL', j.website_url, 'text', j.kl_contact),
    ('Contact_Address', j.address, 'text', j.kl_contact), ('Contact_City', j.city, 'text', j.kl_contact),
    ('Contact_Zip', j.zip, 'text', j.kl_contact)
  ) AS v(col, raw, how, kl)
),
cleaned AS (
  SELECT export_id, ID, col, how, kl,
    raw IS NULL OR raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
    raw, trim(regexp_replace(raw, '<[^>]*>', '', 'g'), ws.chars) AS stripped
  FROM cells, ws
),
valued AS (
  SELECT export_id, ID, col,
    CASE WHEN kl THEN (CASE WHEN how = 'amount' THEN NULL ELSE 'Not Specified' END)
         WHEN how = 'raw' THEN (CASE WHEN missing THEN 'Not Specified' ELSE raw END)
         WHEN missing OR stripped = 'nan' THEN ''
         ELSE stripped END AS text_value,
    CASE WHEN how <> 'amount' OR kl OR missing THEN 0.0
         WHEN regexp_full_match(trim(stripped, (SELECT chars FROM ws)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(stripped AS DOUBLE)) THEN TRY_CAST(stripped AS DOUBLE)
         ELSE 0.0 END AS amount
  FROM cleaned
),
wide AS (
  SELECT export_id, ID,
    max(text_value) FILTER (WHERE col = 'Program_Name') AS Program_Name,
    max(text_value) FILTER (WHERE col = 'Code') AS Code,
    max(text_value) FILTER (WHERE col = 'Program_Website_URL') AS Program_Website_URL,
    max(text_value) FILTER (WHERE col = 'Program_Summary') AS Program_Summary,
    max(text_value) FILTER (WHERE col = 'State_Info_Intro') AS State_Info_Intro,
    max(text_value) FILTER (WHERE col = 'State_Info_History') AS State_Info_History,
    max(text_value) FILTER (WHERE col = 'Renewable_Portfolio_Standard') AS Renewable_Portfolio_Standard,
    max(text_value) FILTER (WHERE col = 'Administrator') AS Administrator,
    max(text_value) FILTER (WHERE col = 'Funding_Source') AS Funding_Source,
    max(amount) FILTER (WHERE col = 'Budget') AS Budget,
    max(text_value) FILTER (WHERE col = 'Organizations') AS Organizations,
    max(text_value) FILTER (WHERE col = 'Contact_First_Name') AS Contact_First_Name,
    max(text_value) FILTER (WHERE col = 'Contact_Last_Name') AS Contact_Last_Name,
    max(text_value) FILTER (WHERE col = 'Contact_Organization_Name') AS Contact_Organization_Name,
    max(text_value) FILTER (WHERE col = 'Contact_Phone') AS Contact_Phone,
    max(text_value) FILTER (WHERE col = 'Contact_Email') AS Contact_Email,
    max(text_value) FILTER (WHERE col = 'Contact_Website_URL') AS Contact_Website_URL,
    max(text_value) FILTER (WHERE col = 'Contact_Address') AS Contact_Address,
    max(text_value) FILTER (WHERE col = 'Contact_City') AS Contact_City,
    max(text_value) FILTER (WHERE col = 'Contact_Zip') AS Contact_Zip
  FROM valued GROUP BY export_id, ID
)
SELECT w.export_id, s.ID, s.County, s.State_ID, s.FIPS, s.State,
  w.Program_Name, w.Code, w.Program_Website_URL, w.Program_Summary, w.State_Info_Intro, w.State_Info_History,
  w.Renewable_Portfolio_Standard, w.Administrator, w.Funding_Source, w.Budget, w.Organizations,
  w.Contact_First_Name, w.Contact_Last_Name, w.Contact_Organization_Name, w.Contact_Phone, w.Contact_Email,
  w.Contact_Website_URL, w.Contact_Address, w.Contact_City, w.Contact_Zip, s.Is_Appalachian
FROM wide w JOIN spine s ON s.ID = w.ID
