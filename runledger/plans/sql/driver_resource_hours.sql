WITH sizes AS (
  SELECT
    application_id,
    job_run_id,
    max(value) FILTER (key = 'spark.driver.cores' AND regexp_full_match(value, '\d{1,6}')) AS cores,
    lower(max(value) FILTER (key = 'spark.driver.memory' AND regexp_full_match(value, '\d{1,9}[kmgtKMGT]'))) AS memory
  FROM {{effective_settings}}
  GROUP BY ALL
), charged AS (
  SELECT
    *,
    cores IS NOT NULL AND memory IS NOT NULL AS sized,
    memory[:-2]::DOUBLE * pow(1024, strpos('kmgt', memory[-1]) - 3) AS gib,
    greatest(seconds, 0) / 3600 AS run_hours
  FROM {{shared/runs_with_status}}
  JOIN sizes USING (application_id, job_run_id)
  WHERE status IS NOT NULL
)
SELECT
  job_role,
  submitted_at::DATE AS run_date,
  count(*) AS runs,
  count(*) FILTER (NOT sized) AS unsized_runs,
  coalesce(sum(cores::INT * run_hours) FILTER (sized), 0) AS core_hours,
  coalesce(sum(gib * run_hours) FILTER (sized), 0) AS gib_hours
FROM charged
GROUP BY ALL
