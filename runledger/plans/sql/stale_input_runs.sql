WITH uses AS (
  FROM {{shared/named_tables}} JOIN {{shared/runs_with_status}} USING (application_id, job_run_id)
), latest AS (
  SELECT
    reader.application_id,
    reader.job_run_id,
    reader.table_name AS source_table,
    loader.application_id AS load_application_id,
    loader.job_run_id AS load_run_id,
    if(loader.finished_at <= reader.submitted_at, loader.status, 'UNFINISHED') AS load_status,
    (
      SELECT max(good.finished_at) FROM uses AS good
      WHERE good.is_target AND good.status = 'SUCCESS'
        AND good.table_name = reader.table_name AND good.finished_at <= reader.submitted_at
    ) AS last_good_at
  FROM uses AS reader
  JOIN uses AS loader ON loader.table_name = reader.table_name AND loader.submitted_at < reader.submitted_at
  WHERE reader.status = 'SUCCESS' AND reader.is_source AND NOT reader.is_target AND loader.is_target
  QUALIFY row_number() OVER (
    PARTITION BY reader.application_id, reader.job_run_id, reader.table_name
    ORDER BY loader.submitted_at DESC, loader.application_id DESC, loader.job_run_id DESC
  ) = 1
)
FROM latest WHERE load_status <> 'SUCCESS'
