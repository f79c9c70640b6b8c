SELECT
  application_id,
  job_run_id,
  job_name,
  submitted_at,
  CASE
    WHEN kind = 'sql' AND regexp_matches(lower(regexp_replace(sql_text, '[^ -~]', '_', 'g')), 'insert overwrite|create table')
      THEN 'rewrites_table'
    WHEN contains(spark_conf, '--jars') THEN 'own_jars'
  END AS reason
FROM {{shared/runs}}
WHERE isodow(submitted_at) <= 5 AND hour(submitted_at) BETWEEN 8 AND 17
  AND NOT starts_with(lower(job_name), 'adhoc') AND reason IS NOT NULL
