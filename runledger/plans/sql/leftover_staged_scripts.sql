SELECT
  bucket_name,
  object_key,
  size_bytes,
  count(job_run_id) AS owners,
  CASE WHEN owners = 0 THEN 'orphan' WHEN count(status) < owners THEN 'in_use' ELSE 'removable' END AS verdict
FROM (SELECT DISTINCT * FROM store_objects)
LEFT JOIN {{shared/staged_runs}} USING (bucket_name, object_key)
LEFT JOIN {{shared/outcomes}} USING (application_id, job_run_id)
WHERE regexp_matches(object_key, 'sql_template_\d{14}\.py$')
GROUP BY bucket_name, object_key, size_bytes
