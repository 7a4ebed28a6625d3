-- Per complete export: spine rows, and those whose state has no line of each member.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
      ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)
      ||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars
),
entries AS (
  SELECT export_id, arg_max(members, landed_at) AS members,
    bool_or(list_contains(keyless_members, 'program.csv')) AS kl_program,
    bool_or(list_contains(keyless_members, 'state_info_content.csv')) AS kl_info,
    bool_or(list_contains(keyless_members, 'contact.csv')) AS kl_contact
  FROM exports GROUP BY export_id
),
complete AS (
  SELECT * FROM entries WHERE list_contains(members, 'program.csv') AND list_contains(members, 'state_info_content.csv')
    AND list_contains(members, 'contact.csv')
),
spine AS (
  SELECT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT)
              ELSE CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS k
  FROM (SELECT trim(state_id, ws.chars) AS t FROM county_lookup, ws)
  WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
),
keys AS (
  SELECT 'program' AS member, export_id, trim(state_id, ws.chars) AS t FROM program_rows, ws
  UNION ALL SELECT 'info', export_id, trim(state_id, ws.chars) FROM state_info_rows, ws
  UNION ALL SELECT 'contact', export_id, trim(state_id, ws.chars) FROM contact_rows, ws
),
present AS (
  SELECT DISTINCT member, export_id,
    coalesce(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE)) THEN
      coalesce(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END, CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT)) END, -1) AS k
  FROM keys
)
SELECT c.export_id, count(*) AS master_rows,
  count(*) FILTER (WHERE c.kl_program OR NOT EXISTS (SELECT 1 FROM present p WHERE p.member = 'program' AND p.export_id = c.export_id AND p.k = s.k)) AS no_program,
  count(*) FILTER (WHERE c.kl_info OR NOT EXISTS (SELECT 1 FROM present p WHERE p.member = 'info' AND p.export_id = c.export_id AND p.k = s.k)) AS no_state_info,
  count(*) FILTER (WHERE c.kl_contact OR NOT EXISTS (SELECT 1 FROM present p WHERE p.member = 'contact' AND p.export_id = c.export_id AND p.k = s.k)) AS no_contact
FROM complete c CROSS JOIN spine s GROUP BY c.export_id
