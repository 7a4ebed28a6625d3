-- Member lines landed more than once, and whether all their copies are identical.
SELECT 'program_rows' AS source_table, export_id, row_ord, count(*) AS copies, count(DISTINCT p) = 1 AS identical
FROM (SELECT export_id, row_ord, p FROM program_rows p) GROUP BY export_id, row_ord HAVING count(*) > 1
UNION ALL
SELECT 'state_info_rows', export_id, row_ord, count(*), count(DISTINCT s) = 1
FROM (SELECT export_id, row_ord, s FROM state_info_rows s) GROUP BY export_id, row_ord HAVING count(*) > 1
UNION ALL
SELECT 'contact_rows', export_id, row_ord, count(*), count(DISTINCT c) = 1
FROM (SELECT export_id, row_ord, c FROM contact_rows c) GROUP BY export_id, row_ord HAVING count(*) > 1
