SELECT t.record_id, t.department,
       coalesce(u.division, t.division) AS division,
       coalesce(u.cost_center, t.cost_center) AS cost_center,
       coalesce(u.site, t.site) AS site
FROM employee_master t
LEFT JOIN departments u ON t.department = u.department
