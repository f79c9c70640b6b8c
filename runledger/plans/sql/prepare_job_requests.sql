SELECT
  request_id,
  resolved.application_id,
  CASE
    WHEN kind = 'file' AND filename <> '' THEN script_prefix || filename
    WHEN kind = 'sql' AND sql_text <> '' THEN
      's3://' || string_split(temp_prefix, '/')[3] || '/'
        || coalesce(array_to_string(string_split(temp_prefix, '/')[4:], '/'), '')
        || 'sql_template_' || strftime(requested_at, '%Y%m%d%H%M%S') || '.py'
  END AS entry_point,
  coalesce(
    spark_conf,
    '--conf spark.executor.cores=4 --conf spark.executor.memory=16g --conf spark.driver.cores=4 --conf spark.driver.memory=16g'
  ) || ' --conf spark.hadoop.hive.metastore.client.factory.class=com.amazonaws.glue.catalog.metastore.AWSGlueDataCatalogHiveClientFactory'
    AS submit_parameters,
  logs_prefix AS log_uri,
  CASE
    WHEN resolved.application_id IS NULL THEN 'no_application'
    WHEN entry_point IS NULL THEN 'no_entry_point'
    ELSE 'ready'
  END AS verdict
FROM app_requests
JOIN {{resolve_application}} resolved USING (request_id)
