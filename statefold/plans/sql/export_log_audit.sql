-- One row per logged export, described by its latest entry.
SELECT export_id, arg_max(source, landed_at) AS source, arg_max(export_month, landed_at) AS export_month,
  count(*) AS times_logged, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  list_contains(arg_max(members, landed_at), 'program.csv') AND list_contains(arg_max(members, landed_at), 'state_info_content.csv')
    AND list_contains(arg_max(members, landed_at), 'contact.csv') AS complete,
  list_filter(['program.csv', 'state_info_content.csv', 'contact.csv'],
              lambda f: NOT coalesce(list_contains(arg_max(members, landed_at), f), false)) AS missing_members,
  arg_max(keyless_members, landed_at) AS keyless_members
FROM exports GROUP BY export_id
