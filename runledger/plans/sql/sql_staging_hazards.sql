SELECT
  job_name,
  count(*) AS sql_runs,
  count(*) FILTER (regexp_matches(sql_text, '[\n\r]')) AS line_break_runs,
  count(*) FILTER (contains(sql_text, '\')) AS backslash_runs,
  max(submitted_at) FILTER (regexp_matches(sql_text, '[\n\r\\]')) AS last_affected_at
FROM {{shared/runs}}
WHERE kind = 'sql' AND sql_text IS NOT NULL
GROUP BY job_name
HAVING last_affected_at IS NOT NULL
