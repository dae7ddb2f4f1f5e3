WITH winner AS (
    SELECT * FROM employee_updates
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id,
       coalesce(u.name, t.name) AS name,
       coalesce(u.salary, t.salary) AS salary,
       coalesce(u.department, t.department) AS department,
       coalesce(u.changed_at, t.modified_at) AS modified_at,
       u.emp_id IS NOT NULL AS applied
FROM employee_master t
LEFT JOIN winner u ON t.emp_id = u.emp_id AND (t.modified_at IS NULL OR t.modified_at < u.changed_at)
