WITH numbered AS (
  SELECT
    application_id, job_run_id, job_name,
    row_number() OVER (PARTITION BY job_name ORDER BY submitted_at, application_id, job_run_id) AS place
  FROM {{shared/runs}}
), settings AS (
  SELECT job_name, place, key, value FROM numbered JOIN {{effective_settings}} USING (application_id, job_run_id)
)
SELECT
  application_id, job_run_id, key, job_name, earlier.value AS old_value, later.value AS new_value,
  CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM settings later
FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM settings) earlier USING (job_name, place, key)
JOIN numbered USING (job_name, place)
WHERE place > 1 AND old_value IS DISTINCT FROM new_value
