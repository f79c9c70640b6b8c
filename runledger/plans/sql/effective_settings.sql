WITH RECURSIVE runs AS (
  SELECT DISTINCT
    application_id,
    job_run_id,
    coalesce(
      spark_conf,
      '--conf spark.executor.cores=4 --conf spark.executor.memory=16g --conf spark.driver.cores=4 --conf spark.driver.memory=16g'
    ) AS conf
  FROM job_runs
), walk AS (
  SELECT conf, [replace(token, '"', '') FOR token IN regexp_extract_all(conf, '(?:[^\s\v"]|"[^"]*(?:"|\z))+')] AS tokens, 1 AS place
  FROM (SELECT DISTINCT conf FROM runs)
  UNION ALL
  SELECT conf, tokens, place + if(tokens[place] IN ('--conf', '--jars', '--files'), 2, 1)
  FROM walk
  WHERE place <= len(tokens)
), assignments AS (
  SELECT conf, place, CASE
    WHEN tokens[place] = '--conf' THEN tokens[place + 1]
    WHEN tokens[place] = '--jars' THEN 'spark.jars=' || tokens[place + 1]
    WHEN tokens[place] = '--files' THEN 'spark.files=' || tokens[place + 1]
    WHEN place > len(tokens) THEN
      'spark.hadoop.hive.metastore.client.factory.class=com.amazonaws.glue.catalog.metastore.AWSGlueDataCatalogHiveClientFactory'
  END AS assigned, strpos(assigned, '=') AS equals_at
  FROM walk
)
SELECT application_id, job_run_id, left(assigned, equals_at - 1) AS key, arg_max(substr(assigned, equals_at + 1), place) AS value
FROM runs
JOIN assignments USING (conf)
WHERE equals_at > 1
GROUP BY ALL
