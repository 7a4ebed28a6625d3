-- Each landed text column's type as inferred from all of its non-missing values.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars),
counts AS (
SELECT 'program_rows' AS source_table, 'state_id' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT state_id AS v, trim(state_id, ws.chars) AS tv, state_id IS NULL OR state_id = '' OR state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'program_id' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT program_id AS v, trim(program_id, ws.chars) AS tv, program_id IS NULL OR program_id = '' OR program_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'name' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT name AS v, trim(name, ws.chars) AS tv, name IS NULL OR name = '' OR name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'code' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT code AS v, trim(code, ws.chars) AS tv, code IS NULL OR code = '' OR code IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'summary' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT summary AS v, trim(summary, ws.chars) AS tv, summary IS NULL OR summary = '' OR summary IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'websiteurl' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT websiteurl AS v, trim(websiteurl, ws.chars) AS tv, websiteurl IS NULL OR websiteurl = '' OR websiteurl IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'administrator' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT administrator AS v, trim(administrator, ws.chars) AS tv, administrator IS NULL OR administrator = '' OR administrator IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'fundingsource' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT fundingsource AS v, trim(fundingsource, ws.chars) AS tv, fundingsource IS NULL OR fundingsource = '' OR fundingsource IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'program_rows' AS source_table, 'budget' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT budget AS v, trim(budget, ws.chars) AS tv, budget IS NULL OR budget = '' OR budget IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM program_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'state_id' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT state_id AS v, trim(state_id, ws.chars) AS tv, state_id IS NULL OR state_id = '' OR state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'introduction' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT introduction AS v, trim(introduction, ws.chars) AS tv, introduction IS NULL OR introduction = '' OR introduction IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'history' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT history AS v, trim(history, ws.chars) AS tv, history IS NULL OR history = '' OR history IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'renewable_portfolio_standard' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT renewable_portfolio_standard AS v, trim(renewable_portfolio_standard, ws.chars) AS tv, renewable_portfolio_standard IS NULL OR renewable_portfolio_standard = '' OR renewable_portfolio_standard IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'organizations' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT organizations AS v, trim(organizations, ws.chars) AS tv, organizations IS NULL OR organizations = '' OR organizations IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'programs' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT programs AS v, trim(programs, ws.chars) AS tv, programs IS NULL OR programs = '' OR programs IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'footnotes' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT footnotes AS v, trim(footnotes, ws.chars) AS tv, footnotes IS NULL OR footnotes = '' OR footnotes IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM state_info_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'state_id' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT state_id AS v, trim(state_id, ws.chars) AS tv, state_id IS NULL OR state_id = '' OR state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'first_name' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT first_name AS v, trim(first_name, ws.chars) AS tv, first_name IS NULL OR first_name = '' OR first_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'last_name' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT last_name AS v, trim(last_name, ws.chars) AS tv, last_name IS NULL OR last_name = '' OR last_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'organization_name' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT organization_name AS v, trim(organization_name, ws.chars) AS tv, organization_name IS NULL OR organization_name = '' OR organization_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'phone' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT phone AS v, trim(phone, ws.chars) AS tv, phone IS NULL OR phone = '' OR phone IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'email' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT email AS v, trim(email, ws.chars) AS tv, email IS NULL OR email = '' OR email IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'website_url' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT website_url AS v, trim(website_url, ws.chars) AS tv, website_url IS NULL OR website_url = '' OR website_url IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'address' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT address AS v, trim(address, ws.chars) AS tv, address IS NULL OR address = '' OR address IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'city' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT city AS v, trim(city, ws.chars) AS tv, city IS NULL OR city = '' OR city IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
UNION ALL
SELECT 'contact_rows' AS source_table, 'zip' AS column_name,
  count(*) FILTER (WHERE NOT m) AS non_missing,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL) AS ints,
  count(*) FILTER (WHERE NOT m AND regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tv AS DOUBLE))) AS numbers,
  count(*) FILTER (WHERE NOT m AND v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
FROM (SELECT zip AS v, trim(zip, ws.chars) AS tv, zip IS NULL OR zip = '' OR zip IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS m FROM contact_rows, ws)
)
SELECT source_table, column_name,
  CASE WHEN non_missing = 0 THEN 'string' WHEN ints = non_missing THEN 'bigint' WHEN numbers = non_missing THEN 'double'
       WHEN bools = non_missing THEN 'boolean' ELSE 'string' END AS inferred_type, non_missing
FROM counts
