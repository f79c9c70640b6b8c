-- Runs of one kind per application and role. The parameters come from runs_by_role.properties.
SELECT
  application_id,
  job_role,
  count(DISTINCT job_run_id) AS runs,
  min(submitted_at) AS first_submitted_at,
  max(submitted_at) AS last_submitted_at
FROM IDENTIFIER(:table)
WHERE kind = :kind
  AND submitted_at >= CAST(:from AS TIMESTAMP_NTZ)
  AND submitted_at < CAST(:to AS TIMESTAMP_NTZ)
  AND job_name <> :skip_name
GROUP BY application_id, job_role
