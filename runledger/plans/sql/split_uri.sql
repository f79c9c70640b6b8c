SELECT
  uri,
  string_split(uri, '/')[3] AS bucket,
  CASE WHEN bucket IS NOT NULL THEN coalesce(array_to_string(string_split(uri, '/')[4:], '/'), '') END AS key
FROM (SELECT uri FROM log_objects UNION SELECT unnest([script_prefix, logs_prefix, temp_prefix]) FROM job_runs)
WHERE uri IS NOT NULL
