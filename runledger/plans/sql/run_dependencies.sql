WITH lists AS (
  SELECT
    application_id,
    job_run_id,
    string_split(coalesce(max(value) FILTER (key = 'spark.jars'), ''), ',') AS all_jars,
    string_split(coalesce(max(value) FILTER (key = 'spark.files'), ''), ',') AS all_files,
    regexp_split_to_array(coalesce(max(value) FILTER (key = 'spark.driver.extraJavaOptions'), ''), '[\s\v]') AS pieces
  FROM {{effective_settings}}
  GROUP BY ALL
), definitions AS (
  SELECT
    application_id,
    job_run_id,
    regexp_extract(piece, '^-D([^=]*)', 1) AS name,
    arg_max(regexp_extract(piece, '=(.*)', 1), place) AS value
  FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lists)
  WHERE name <> ''
  GROUP BY ALL
), sorted AS (
  SELECT application_id, job_run_id, list({name: name, value: value} ORDER BY name) AS defined FROM definitions GROUP BY ALL
)
SELECT
  application_id,
  job_run_id,
  list_filter(all_jars, lambda entry, place: entry <> '' AND list_position(all_jars, entry) = place) AS jars,
  list_filter(all_files, lambda entry, place: entry <> '' AND list_position(all_files, entry) = place) AS files,
  coalesce(defined, []) AS system_properties
FROM lists
LEFT JOIN sorted USING (application_id, job_run_id)
