WITH defaults AS (
  SELECT
    scope,
    arg_min(id, list_pos) AS default_id,
    arg_min(state, list_pos) AS default_state,
    arg_min(id, list_pos) FILTER (state = 'STARTED') AS active_id
  FROM applications
  WHERE type = 'Spark'
  GROUP BY scope
)
SELECT
  scope, default_id, default_state, active_id,
  count(request_id) AS requests,
  count(request_id) FILTER (coalesce(application_id, '') = '') AS default_requests,
  default_requests > 0 AND default_state IS DISTINCT FROM 'STARTED' AS at_risk
FROM (SELECT scope FROM applications UNION SELECT scope FROM app_requests)
LEFT JOIN defaults USING (scope)
LEFT JOIN app_requests USING (scope)
GROUP BY scope, default_id, default_state, active_id
