WITH parsed AS (
  SELECT DISTINCT audit_id, CASE
    -- DuckDB accepts trailing commas, NaN and Infinity, which JSON does not.
    WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf') THEN NULL
    WHEN regexp_matches(payload, '^\s*\{') AND json_valid(payload) THEN payload
  END AS body
  FROM job_requests
)
SELECT
  audit_id,
  body ->> '$.applicationId' AS application_id,
  body ->> '$.executionRoleArn' AS job_role,
  body ->> '$.name' AS job_name,
  body ->> '$.jobDriver.sparkSubmit.entryPoint' AS entry_point,
  json_extract(body, '$.jobDriver.sparkSubmit.entryPointArguments')::VARCHAR[] AS arguments,
  body ->> '$.jobDriver.sparkSubmit.sparkSubmitParameters' AS submit_parameters,
  body ->> '$.configurationOverrides.monitoringConfiguration.s3MonitoringConfiguration.logUri' AS log_uri,
  CASE WHEN arguments[1] = 'spark-sql' AND arguments[2] = '-e' THEN arguments[3] END AS sql_text,
  CASE
    WHEN body IS NULL THEN 'malformed'
    WHEN application_id <> '' AND job_role <> '' AND entry_point <> '' THEN 'ok'
    ELSE 'incomplete'
  END AS verdict
FROM parsed
