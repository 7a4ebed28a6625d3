-- Every distinct landed program line, cleaned like the master's program fields.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
lines AS (SELECT DISTINCT * FROM program_rows),
cells AS (
  SELECT l.export_id, l.row_ord, l.program_id, trim(l.state_id, ws.chars) AS sid_t, col, raw,
    raw IS NULL OR raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
    trim(regexp_replace(raw, '<[^>]*>', '', 'g'), ws.chars) AS stripped
  FROM lines l, ws,
  LATERAL (VALUES ('name', l.name), ('code', l.code), ('websiteurl', l.websiteurl), ('summary', l.summary),
                  ('administrator', l.administrator), ('fundingsource', l.fundingsource), ('budget', l.budget)) AS v(col, raw)
),
wide AS (
  SELECT export_id, row_ord, any_value(program_id) AS program_id, any_value(sid_t) AS sid_t,
    max(CASE WHEN missing THEN 'Not Specified' ELSE raw END) FILTER (WHERE col = 'name') AS Program_Name,
    max(CASE WHEN missing THEN 'Not Specified' ELSE raw END) FILTER (WHERE col = 'code') AS Code,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'websiteurl') AS Program_Website_URL,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'summary') AS Program_Summary,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'administrator') AS Administrator,
    max(CASE WHEN missing OR stripped = 'nan' THEN '' ELSE stripped END) FILTER (WHERE col = 'fundingsource') AS Funding_Source,
    max(CASE WHEN NOT missing AND regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(stripped AS DOUBLE)) THEN TRY_CAST(stripped AS DOUBLE) ELSE 0.0 END)
        FILTER (WHERE col = 'budget') AS Budget
  FROM cells GROUP BY export_id, row_ord
)
SELECT export_id, row_ord,
  coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
       coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS state_key,
  program_id, Program_Name, Code, Program_Website_URL, Program_Summary, Administrator, Funding_Source, Budget
FROM wide
