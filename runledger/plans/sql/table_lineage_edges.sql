WITH named AS {{shared/named_tables}}
SELECT
  sources.table_name AS source_table,
  targets.table_name AS target_table,
  count(*) AS runs,
  count(DISTINCT job_name) AS jobs,
  max(submitted_at) AS last_submitted_at
FROM named AS sources
JOIN named AS targets USING (application_id, job_run_id)
JOIN {{shared/runs}} USING (application_id, job_run_id)
WHERE sources.is_source AND targets.is_target AND source_table <> target_table
GROUP BY ALL
