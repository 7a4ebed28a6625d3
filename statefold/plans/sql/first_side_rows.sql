-- Per member, export and state key: the first line the master uses and how many lines share the key.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
lines AS (
  SELECT 'program' AS member, 'program.csv' AS file, export_id, row_ord, any_value(state_id) AS state_id FROM program_rows GROUP BY export_id, row_ord
  UNION ALL
  SELECT 'state_info_content', 'state_info_content.csv', export_id, row_ord, any_value(state_id) FROM state_info_rows GROUP BY export_id, row_ord
  UNION ALL
  SELECT 'contact', 'contact.csv', export_id, row_ord, any_value(state_id) FROM contact_rows GROUP BY export_id, row_ord
),
kept AS (
  SELECT l.*, trim(l.state_id, ws.chars) AS sid_t FROM lines l, ws
  WHERE NOT EXISTS (SELECT 1 FROM exports e WHERE e.export_id = l.export_id AND list_contains(e.keyless_members, l.file))
)
SELECT member, export_id,
  coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(sid_t AS DOUBLE)) THEN
       coalesce(CASE WHEN regexp_full_match(sid_t, '[+-]?[0-9]+') THEN TRY_CAST(sid_t AS BIGINT) END,
                CAST(trunc(TRY_CAST(sid_t AS DOUBLE)) AS BIGINT)) END, -1) AS state_key,
  min(row_ord) AS first_row_ord, count(*) AS lines
FROM kept GROUP BY ALL
