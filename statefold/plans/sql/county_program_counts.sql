-- For every spine row of each source's newest complete export: its state's program lines and stated budget.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
entries AS (
  SELECT export_id, arg_max(source, landed_at) AS source, arg_max(export_month, landed_at) AS export_month,
         max(landed_at) AS landed_at, arg_max(members, landed_at) AS members,
         bool_or(list_contains(keyless_members, 'program.csv')) AS kl_program
  FROM exports GROUP BY export_id
),
chosen AS (
  SELECT * FROM entries
  WHERE list_contains(members, 'program.csv') AND list_contains(members, 'state_info_content.csv')
    AND list_contains(members, 'contact.csv')
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY export_month DESC, landed_at DESC, export_id ASC) = 1
),
spine AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS ID,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT)
         ELSE CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS State_ID
  FROM (SELECT row_ord, trim(state_id, ws.chars) AS t FROM county_lookup, ws)
  WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
),
lines AS (
  SELECT export_id, row_ord, any_value(state_id) AS state_id, any_value(budget) AS budget FROM program_rows GROUP BY export_id, row_ord
),
priced AS (
  SELECT export_id, row_ord,
    coalesce(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE)) THEN
      coalesce(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END, CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT)) END, -1) AS k,
    CASE WHEN budget IS NULL OR budget IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         WHEN regexp_full_match(trim(regexp_replace(budget, '<[^>]*>', '', 'g'), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(regexp_replace(budget, '<[^>]*>', '', 'g'), ws.chars) AS DOUBLE))
         THEN TRY_CAST(trim(regexp_replace(budget, '<[^>]*>', '', 'g'), ws.chars) AS DOUBLE) END AS amount
  FROM (SELECT *, trim(state_id, ws.chars) AS t FROM lines, ws), ws
),
totals AS (
  SELECT export_id, k, count(*) AS programs, count(amount) AS priced, coalesce(sum(amount), 0.0) AS total_budget
  FROM priced GROUP BY export_id, k
)
SELECT c.export_id, s.ID, s.State_ID,
  CASE WHEN c.kl_program THEN 0 ELSE coalesce(t.programs, 0) END AS programs,
  CASE WHEN c.kl_program THEN 0 ELSE coalesce(t.priced, 0) END AS priced,
  CASE WHEN c.kl_program THEN 0.0 ELSE coalesce(t.total_budget, 0.0) END AS total_budget
FROM chosen c CROSS JOIN spine s
LEFT JOIN totals t ON t.export_id = c.export_id AND t.k = s.State_ID
