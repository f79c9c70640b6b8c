WITH this_week AS (
  SELECT DISTINCT date_trunc('week', submitted_at)::DATE AS week_start, job_name
  FROM {{shared/runs_with_status}}
  WHERE status = 'FAILED'
), week_before AS (
  SELECT week_start + 7 AS week_start, job_name FROM this_week
), trends AS (
  SELECT *, 'still' AS trend FROM (FROM this_week INTERSECT FROM week_before)
  UNION ALL SELECT *, 'new' FROM (FROM this_week EXCEPT FROM week_before)
  UNION ALL SELECT *, 'cleared' FROM (FROM week_before EXCEPT FROM this_week)
)
SELECT * FROM trends WHERE week_start IN (SELECT date_trunc('week', submitted_at)::DATE FROM job_runs)
