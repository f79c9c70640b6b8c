WITH causes AS (
  SELECT
    application_id,
    job_run_id,
    last(exception_class ORDER BY line_no) AS exception_class,
    last(message ORDER BY line_no) AS message,
    count(*) AS found
  FROM {{shared/exception_lines}}
  GROUP BY ALL
)
SELECT
  application_id, job_run_id, exception_class, message, coalesce(found, 0) AS exception_lines,
  CASE WHEN coalesce(content, '') = '' THEN 'no_log' WHEN found IS NULL THEN 'no_exception' ELSE 'found' END AS evidence
FROM {{shared/outcomes}}
LEFT JOIN (FROM driver_logs WHERE log_type = 'stderr') USING (application_id, job_run_id)
LEFT JOIN causes USING (application_id, job_run_id)
WHERE status = 'FAILED'
