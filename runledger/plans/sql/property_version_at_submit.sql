WITH named AS (
  SELECT application_id, job_run_id, unnest(string_split(value, ',')) AS uri
  FROM {{effective_settings}}
  WHERE key = 'spark.files'
)
SELECT
  application_id,
  job_run_id,
  uri,
  max(modified_at) FILTER (modified_at <= submitted_at) AS version_at,
  min(modified_at) FILTER (modified_at > submitted_at) AS replaced_at
FROM named
JOIN job_runs USING (application_id, job_run_id)
LEFT JOIN property_files USING (uri)
WHERE ends_with(uri, '.properties')
GROUP BY ALL
