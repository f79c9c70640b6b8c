WITH counted AS (SELECT * FROM {{shared/runs_with_status}} WHERE status IN ('SUCCESS', 'FAILED')), per_setting AS (
  SELECT key, value, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed
  FROM counted
  JOIN {{effective_settings}} USING (application_id, job_run_id)
  GROUP BY ALL
)
SELECT
  *,
  failed / runs AS failure_rate,
  ((SELECT count(*) FROM counted WHERE status = 'FAILED') - failed) / nullif((SELECT count(*) FROM counted) - runs, 0) AS other_rate
FROM per_setting
