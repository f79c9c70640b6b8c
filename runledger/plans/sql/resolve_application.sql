SELECT request_id, scope, coalesce(nullif(application_id, ''), default_id) AS application_id
FROM app_requests
LEFT JOIN (SELECT scope, arg_min(id, list_pos) AS default_id FROM applications WHERE type = 'Spark' GROUP BY scope) USING (scope)
