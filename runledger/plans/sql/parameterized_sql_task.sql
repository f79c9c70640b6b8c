SELECT
  application_id,
  job_role,
  count(*) AS runs,
  min(submitted_at) AS first_submitted_at,
  max(submitted_at) AS last_submitted_at
FROM {{shared/runs}}
WHERE kind = 'sql' AND submitted_at >= '2024-01-08' AND submitted_at < '2024-01-22' AND job_name <> 'x'' OR ''1''=''1'
GROUP BY ALL
