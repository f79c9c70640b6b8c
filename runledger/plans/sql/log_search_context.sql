WITH numbered AS (
  SELECT application_id, job_run_id, log_type, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
  FROM (SELECT *, string_split(regexp_replace(content, '\n\z', ''), chr(10)) AS lines FROM driver_logs)
)
SELECT
  *,
  coalesce(list(line) OVER (log ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS lines_before,
  coalesce(list(line) OVER (log ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), []) AS lines_after
FROM numbered
WINDOW log AS (PARTITION BY application_id, job_run_id, log_type ORDER BY line_no)
QUALIFY contains(translate(line, 'TIMEDOU', 'timedou'), 'timed out')
