WITH winner AS (
    SELECT * FROM employee_updates
    WHERE salary IS NOT NULL AND batch_id IN (SELECT batch_id FROM update_batches WHERE source_system = 'payroll')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.emp_id, t.name, coalesce(u.salary, t.salary) AS salary, t.department
FROM employees t
LEFT JOIN winner u ON t.emp_id = u.emp_id
