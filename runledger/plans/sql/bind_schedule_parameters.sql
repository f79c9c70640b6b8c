SELECT
  application_id,
  job_run_id,
  replace(
    replace(spark_conf, '$(schedule_time)', coalesce(strftime(schedule_time, '%Y%m%d%H%M%S'), '$(schedule_time)')),
    '$(offset_hour)',
    coalesce(offset_hour::VARCHAR, '$(offset_hour)')
  ) AS bound_conf,
  list_sort(list_distinct(regexp_extract_all(bound_conf, '\$\((\w+)\)', 1))) AS unbound
FROM {{shared/runs}}
LEFT JOIN task_runs USING (task_id)
WHERE contains(spark_conf, '$(')
