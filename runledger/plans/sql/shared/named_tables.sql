WITH tokens AS (
  SELECT application_id, job_run_id, lower(unnest(found)) AS token, generate_subscripts(found, 1) AS place
  FROM (SELECT *, regexp_extract_all(sql_text, '[\w.]+') AS found FROM {{shared/runs}})
), qualified AS (
  SELECT *, lag(token) OVER run AS one_before, lag(token, 2) OVER run || ' ' || one_before AS two_before
  FROM tokens
  WINDOW run AS (PARTITION BY application_id, job_run_id ORDER BY place)
  QUALIFY contains(token, '.')
)
SELECT
  application_id,
  job_run_id,
  token AS table_name,
  count(*) FILTER (one_before IN ('from', 'join')) > 0 AS is_source,
  count(*) FILTER (one_before = 'into' OR two_before IN ('overwrite table', 'create table', 'not exists')) > 0 AS is_target
FROM qualified
GROUP BY ALL
