SELECT
  unnest(['parquet', 'orc', 'csv', 'json']) AS file_format,
  application_id, job_run_id, task_id, job_name, sql_text, spark_conf, submitted_at
FROM {{shared/runs}}
