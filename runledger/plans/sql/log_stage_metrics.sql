WITH reports AS (
  SELECT application_id, job_run_id, line_no, regexp_extract(
    line, 'StageClock: stage (\d{1,12}) done: tasks=(\d{1,12}) millis=(\d{1,12}) spilled_bytes=(\d{1,12})$', ['s', 't', 'm', 'b']
  ) AS report
  FROM {{shared/stderr_lines}}
), used AS (
  SELECT application_id, job_run_id, report.s::BIGINT AS stage, count(*) AS reported, arg_max(report, line_no) AS latest
  FROM reports
  WHERE report.s <> ''
  GROUP BY ALL
)
SELECT
  application_id,
  job_run_id,
  count(*) AS stages,
  count(*) FILTER (reported > 1) AS retried_stages,
  sum(latest.t::BIGINT)::BIGINT AS tasks,
  sum(latest.m::BIGINT)::BIGINT AS millis,
  sum(latest.b::BIGINT)::BIGINT AS spilled_bytes,
  first(stage ORDER BY latest.m::BIGINT DESC, stage) AS slowest_stage
FROM used
GROUP BY ALL
