-- Stated program budgets per export and state key over distinct program lines
-- of exports that do not log program.csv as keyless.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
keyless AS (SELECT DISTINCT export_id FROM exports WHERE list_contains(keyless_members, 'program.csv')),
lines AS (
  SELECT DISTINCT export_id, row_ord, state_id, budget FROM program_rows
  WHERE export_id NOT IN (SELECT export_id FROM keyless)
),
t AS (
  SELECT export_id, row_ord, trim(state_id, ws.chars) AS sid_t,
    CASE WHEN budget IS NULL OR budget IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN NULL ELSE trim(regexp_replace(budget, '<[^>]*>', '', 'g'), ws.chars) END AS b
  FROM lines, ws
)
SELECT export_id,
  coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
       coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS state_key,
  count(*) AS lines,
  count(*) FILTER (WHERE regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(b AS DOUBLE))) AS priced_lines,
  coalesce(sum(TRY_CAST(b AS DOUBLE)) FILTER (WHERE regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(b AS DOUBLE))), 0.0) AS total_budget
FROM t GROUP BY ALL
