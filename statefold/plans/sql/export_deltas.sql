-- Each complete export against its source's previous complete export: distinct member lines.
WITH entries AS (
  SELECT export_id, arg_max(source, landed_at) AS source, arg_max(export_month, landed_at) AS export_month,
         max(landed_at) AS landed_at, arg_max(members, landed_at) AS members
  FROM exports GROUP BY export_id
),
complete AS (
  SELECT *, lag(export_id) OVER (PARTITION BY source ORDER BY export_month, landed_at, export_id) AS previous_export_id
  FROM entries WHERE list_contains(members, 'program.csv') AND list_contains(members, 'state_info_content.csv')
    AND list_contains(members, 'contact.csv')
),
counts AS (
  SELECT 'program' AS member, export_id, count(DISTINCT row_ord) AS n FROM program_rows GROUP BY export_id
  UNION ALL SELECT 'state_info_content', export_id, count(DISTINCT row_ord) FROM state_info_rows GROUP BY export_id
  UNION ALL SELECT 'contact', export_id, count(DISTINCT row_ord) FROM contact_rows GROUP BY export_id
)
SELECT c.source, c.export_id, m.member, c.previous_export_id,
  coalesce(now.n, 0) AS lines, coalesce(prev.n, 0) AS previous_lines
FROM complete c
CROSS JOIN (VALUES ('program'), ('state_info_content'), ('contact')) AS m(member)
LEFT JOIN counts now ON now.export_id = c.export_id AND now.member = m.member
LEFT JOIN counts prev ON prev.export_id = c.previous_export_id AND prev.member = m.member
WHERE c.previous_export_id IS NOT NULL
