-- Distinct member lines whose state id is missing or not a number (keyless members left out).
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
lines AS (
  SELECT DISTINCT 'program' AS member, 'program.csv' AS file, export_id, row_ord, state_id FROM program_rows
  UNION ALL
  SELECT DISTINCT 'state_info_content', 'state_info_content.csv', export_id, row_ord, state_id FROM state_info_rows
  UNION ALL
  SELECT DISTINCT 'contact', 'contact.csv', export_id, row_ord, state_id FROM contact_rows
)
SELECT member, export_id, row_ord, state_id
FROM lines l, ws
WHERE NOT coalesce(regexp_full_match(trim(state_id, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(state_id, ws.chars) AS DOUBLE)), false)
  AND NOT EXISTS (SELECT 1 FROM exports e WHERE e.export_id = l.export_id AND list_contains(e.keyless_members, l.file))
