WITH numbered AS (
  SELECT *, count(*) FILTER (status = 'SUCCESS') OVER earlier AS successes_before
  FROM {{shared/runs_with_status}}
  WHERE status IN ('SUCCESS', 'FAILED')
  WINDOW earlier AS (
    PARTITION BY job_name ORDER BY submitted_at, application_id, job_run_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
), streaks AS (
  SELECT
    job_name,
    successes_before,
    count(*) FILTER (status = 'FAILED') AS failures,
    first(finished_at ORDER BY submitted_at, application_id, job_run_id) AS began_at,
    max(finished_at) FILTER (status = 'SUCCESS') AS recovered_at
  FROM numbered
  GROUP BY ALL
)
SELECT
  job_name,
  (row_number() OVER (PARTITION BY job_name ORDER BY successes_before))::INT AS streak_no,
  failures, began_at, recovered_at,
  date_diff('microsecond', began_at, recovered_at) / 1e6 AS recovery_seconds
FROM streaks
WHERE failures > 0
