WITH needed AS (
  SELECT application_id, job_run_id, unnest(string_split(value, ',')) AS uri
  FROM {{effective_settings}}
  WHERE key IN ('spark.jars', 'spark.files')
  UNION
  SELECT application_id, job_run_id, script_prefix || filename FROM job_runs WHERE kind = 'file'
)
SELECT
  uri,
  CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty' END AS problem,
  count(*) AS runs,
  count(DISTINCT job_name) AS jobs,
  max(submitted_at) AS last_needed_at
FROM needed
JOIN {{shared/runs}} USING (application_id, job_run_id)
LEFT JOIN (SELECT DISTINCT 's3://' || bucket_name || '/' || object_key AS uri, size_bytes FROM store_objects) USING (uri)
WHERE starts_with(uri, 's3://') AND problem IS NOT NULL
GROUP BY ALL
