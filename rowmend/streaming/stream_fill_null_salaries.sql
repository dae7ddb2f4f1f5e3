WITH winner AS (
    SELECT * FROM employee_updates
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at NULLS LAST, update_id) = 1
)
SELECT t.record_id, t.emp_id, coalesce(t.salary, u.salary) AS salary, u.update_id
FROM employee_master t
LEFT JOIN winner u ON t.emp_id = u.emp_id AND t.salary IS NULL
