SELECT
  run_date,
  count(*) AS jobs,
  sum(n)::BIGINT AS runs,
  first(job_name ORDER BY n DESC, job_name) AS busiest_job,
  max(n) AS busiest_runs
FROM (SELECT submitted_at::DATE AS run_date, job_name, count(*) AS n FROM {{shared/runs}} GROUP BY ALL)
GROUP BY run_date
