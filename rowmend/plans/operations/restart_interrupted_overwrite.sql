WITH winner AS (
    SELECT * FROM employee_updates
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT 'after_stop' AS phase, emp_id, name, salary, department FROM employees
UNION ALL
SELECT 'after_restart', t.emp_id, t.name, coalesce(u.salary, t.salary), t.department
FROM employees t
LEFT JOIN winner u ON t.emp_id = u.emp_id
