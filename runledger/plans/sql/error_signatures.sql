SELECT
  exception_class,
  regexp_replace(regexp_replace(coalesce(message, ''), '''[^'']*''', '?', 'g'), '\d+', '#', 'g') AS pattern,
  count(*) AS occurrences,
  count(DISTINCT (application_id, job_run_id)) AS runs,
  count(DISTINCT application_id) AS applications,
  min(modified_at) AS first_seen,
  max(modified_at) AS last_seen
FROM {{shared/exception_lines}}
GROUP BY ALL
