SELECT application_id, job_run_id, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (
  SELECT *, string_split(regexp_replace(content, '\n\z', ''), chr(10)) AS lines
  FROM driver_logs
  WHERE log_type = 'stderr' AND content <> ''
)
