WITH late AS (
    SELECT * FROM employee_updates
    WHERE received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id,
       coalesce(u.name, t.name) AS name,
       coalesce(u.salary, t.salary) AS salary,
       coalesce(u.department, t.department) AS department
FROM employee_master t
LEFT JOIN late u ON t.emp_id = u.emp_id
