SELECT
  application_id,
  job_run_id,
  CASE WHEN kind = 'file' THEN script_prefix || filename END AS script_uri,
  logs_prefix || 'applications/' || application_id || '/jobs/' || job_run_id || '/SPARK_DRIVER/stderr.gz' AS stderr_uri,
  logs_prefix || 'applications/' || application_id || '/jobs/' || job_run_id || '/SPARK_DRIVER/stdout.gz' AS stdout_uri
FROM {{shared/runs}}
