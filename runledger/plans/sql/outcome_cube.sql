SELECT
  grouping(release_label, kind, status)::INT AS total_mask,
  release_label, kind, status, count(*) AS runs, count(DISTINCT job_name) AS jobs
FROM {{shared/runs_with_status}}
LEFT JOIN applications ON id = application_id
GROUP BY CUBE (release_label, kind, status)
HAVING count(*) > 0
