-- County rows with a numeric state id, names title-cased, FIPS padded.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
t AS (
  SELECT c.*, trim(state_id, ws.chars) AS sid_t, trim(county, ws.chars) AS county_t, trim(state, ws.chars) AS state_t,
         trim(fips, ws.chars) AS fips_t
  FROM county_lookup c, ws
),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
      coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
               CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT))
    END AS sid
  FROM t
)
SELECT row_ord,
  CASE WHEN county IS NULL OR county IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
       THEN 'Not Specified'
       ELSE array_to_string(list_transform(regexp_extract_all(county_t, '(\p{L}+|\P{L}+)'),
            lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS County,
  sid AS State_ID,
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
FROM n WHERE sid IS NOT NULL
