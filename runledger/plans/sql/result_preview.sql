WITH first_rows AS (
  SELECT
    (row_number() OVER (ORDER BY submitted_at, application_id, job_run_id))::INT AS row_no,
    job_run_id, task_id, job_name, filename, sql_text, spark_conf
  FROM job_runs
  QUALIFY row_no <= 20
), cells AS (
  SELECT
    row_no,
    coalesce(COLUMNS(* EXCLUDE row_no)::VARCHAR, 'NULL').replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t')
  FROM first_rows
)
SELECT
  row_no,
  if(length(COLUMNS(* EXCLUDE row_no)) > 20, left(COLUMNS(* EXCLUDE row_no), 17) || '...', COLUMNS(* EXCLUDE row_no))
FROM cells
