WITH counted AS (
  SELECT job_name, submitted_at, status = 'FAILED' AS failed
  FROM {{shared/runs_with_status}}
  WHERE status IN ('SUCCESS', 'FAILED')
), flagged AS (
  SELECT *, failed AND NOT EXISTS (
    FROM counted later WHERE later.job_name = run.job_name AND NOT later.failed AND later.submitted_at > run.submitted_at
  ) AS is_open
  FROM counted run
)
SELECT
  job_name,
  count(*) FILTER (is_open) AS open_failures,
  min(submitted_at) FILTER (is_open) AS failing_since,
  max(submitted_at) FILTER (NOT failed) AS last_success_at,
  count(*) FILTER (failed) / count(*) AS failure_rate,
  count(*) FILTER (failed) / count(*) > (SELECT count(*) FILTER (failed) / count(*) FROM counted) AS above_fleet
FROM flagged
GROUP BY job_name
HAVING open_failures > 0
