SELECT
  's3://' || bucket_name || '/' || object_key AS staged_uri,
  count(*) AS runs,
  count(DISTINCT sql_text) AS statements,
  list_sort(list(DISTINCT job_name)) AS job_names,
  count(DISTINCT sql_text) > 1 AS harmful
FROM {{shared/staged_runs}}
GROUP BY ALL
HAVING count(*) > 1
