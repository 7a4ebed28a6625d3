-- Per landed text column, over distinct lines: null, empty and null-token cells.
SELECT 'program_rows' AS source_table, 'state_id' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE state_id IS NULL) AS null_cells, count(*) FILTER (WHERE state_id = '') AS empty_cells,
  count(*) FILTER (WHERE state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE state_id IS NOT NULL AND state_id <> '' AND state_id NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'program_id' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE program_id IS NULL) AS null_cells, count(*) FILTER (WHERE program_id = '') AS empty_cells,
  count(*) FILTER (WHERE program_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE program_id IS NOT NULL AND program_id <> '' AND program_id NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'name' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE name IS NULL) AS null_cells, count(*) FILTER (WHERE name = '') AS empty_cells,
  count(*) FILTER (WHERE name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE name IS NOT NULL AND name <> '' AND name NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'code' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE code IS NULL) AS null_cells, count(*) FILTER (WHERE code = '') AS empty_cells,
  count(*) FILTER (WHERE code IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE code IS NOT NULL AND code <> '' AND code NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'summary' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE summary IS NULL) AS null_cells, count(*) FILTER (WHERE summary = '') AS empty_cells,
  count(*) FILTER (WHERE summary IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE summary IS NOT NULL AND summary <> '' AND summary NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'websiteurl' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE websiteurl IS NULL) AS null_cells, count(*) FILTER (WHERE websiteurl = '') AS empty_cells,
  count(*) FILTER (WHERE websiteurl IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE websiteurl IS NOT NULL AND websiteurl <> '' AND websiteurl NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'administrator' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE administrator IS NULL) AS null_cells, count(*) FILTER (WHERE administrator = '') AS empty_cells,
  count(*) FILTER (WHERE administrator IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE administrator IS NOT NULL AND administrator <> '' AND administrator NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'fundingsource' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE fundingsource IS NULL) AS null_cells, count(*) FILTER (WHERE fundingsource = '') AS empty_cells,
  count(*) FILTER (WHERE fundingsource IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE fundingsource IS NOT NULL AND fundingsource <> '' AND fundingsource NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'program_rows' AS source_table, 'budget' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE budget IS NULL) AS null_cells, count(*) FILTER (WHERE budget = '') AS empty_cells,
  count(*) FILTER (WHERE budget IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE budget IS NOT NULL AND budget <> '' AND budget NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM program_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'state_id' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE state_id IS NULL) AS null_cells, count(*) FILTER (WHERE state_id = '') AS empty_cells,
  count(*) FILTER (WHERE state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE state_id IS NOT NULL AND state_id <> '' AND state_id NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'introduction' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE introduction IS NULL) AS null_cells, count(*) FILTER (WHERE introduction = '') AS empty_cells,
  count(*) FILTER (WHERE introduction IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE introduction IS NOT NULL AND introduction <> '' AND introduction NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'history' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE history IS NULL) AS null_cells, count(*) FILTER (WHERE history = '') AS empty_cells,
  count(*) FILTER (WHERE history IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE history IS NOT NULL AND history <> '' AND history NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'renewable_portfolio_standard' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE renewable_portfolio_standard IS NULL) AS null_cells, count(*) FILTER (WHERE renewable_portfolio_standard = '') AS empty_cells,
  count(*) FILTER (WHERE renewable_portfolio_standard IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE renewable_portfolio_standard IS NOT NULL AND renewable_portfolio_standard <> '' AND renewable_portfolio_standard NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'organizations' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE organizations IS NULL) AS null_cells, count(*) FILTER (WHERE organizations = '') AS empty_cells,
  count(*) FILTER (WHERE organizations IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE organizations IS NOT NULL AND organizations <> '' AND organizations NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'programs' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE programs IS NULL) AS null_cells, count(*) FILTER (WHERE programs = '') AS empty_cells,
  count(*) FILTER (WHERE programs IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE programs IS NOT NULL AND programs <> '' AND programs NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'state_info_rows' AS source_table, 'footnotes' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE footnotes IS NULL) AS null_cells, count(*) FILTER (WHERE footnotes = '') AS empty_cells,
  count(*) FILTER (WHERE footnotes IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE footnotes IS NOT NULL AND footnotes <> '' AND footnotes NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM state_info_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'state_id' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE state_id IS NULL) AS null_cells, count(*) FILTER (WHERE state_id = '') AS empty_cells,
  count(*) FILTER (WHERE state_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE state_id IS NOT NULL AND state_id <> '' AND state_id NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'first_name' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE first_name IS NULL) AS null_cells, count(*) FILTER (WHERE first_name = '') AS empty_cells,
  count(*) FILTER (WHERE first_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE first_name IS NOT NULL AND first_name <> '' AND first_name NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'last_name' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE last_name IS NULL) AS null_cells, count(*) FILTER (WHERE last_name = '') AS empty_cells,
  count(*) FILTER (WHERE last_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE last_name IS NOT NULL AND last_name <> '' AND last_name NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'organization_name' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE organization_name IS NULL) AS null_cells, count(*) FILTER (WHERE organization_name = '') AS empty_cells,
  count(*) FILTER (WHERE organization_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE organization_name IS NOT NULL AND organization_name <> '' AND organization_name NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'phone' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE phone IS NULL) AS null_cells, count(*) FILTER (WHERE phone = '') AS empty_cells,
  count(*) FILTER (WHERE phone IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '' AND phone NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'email' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE email IS NULL) AS null_cells, count(*) FILTER (WHERE email = '') AS empty_cells,
  count(*) FILTER (WHERE email IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE email IS NOT NULL AND email <> '' AND email NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'website_url' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE website_url IS NULL) AS null_cells, count(*) FILTER (WHERE website_url = '') AS empty_cells,
  count(*) FILTER (WHERE website_url IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE website_url IS NOT NULL AND website_url <> '' AND website_url NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'address' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE address IS NULL) AS null_cells, count(*) FILTER (WHERE address = '') AS empty_cells,
  count(*) FILTER (WHERE address IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE address IS NOT NULL AND address <> '' AND address NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'city' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE city IS NULL) AS null_cells, count(*) FILTER (WHERE city = '') AS empty_cells,
  count(*) FILTER (WHERE city IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE city IS NOT NULL AND city <> '' AND city NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
UNION ALL
SELECT 'contact_rows' AS source_table, 'zip' AS column_name, count(*) AS lines,
  count(*) FILTER (WHERE zip IS NULL) AS null_cells, count(*) FILTER (WHERE zip = '') AS empty_cells,
  count(*) FILTER (WHERE zip IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
  count(*) FILTER (WHERE zip IS NOT NULL AND zip <> '' AND zip NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS present
FROM (SELECT DISTINCT ON (export_id, row_ord) * FROM contact_rows)
