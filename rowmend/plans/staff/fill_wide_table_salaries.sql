WITH winner AS (
    SELECT * FROM employee_updates
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.* REPLACE (coalesce(t.salary, u.salary) AS salary)
FROM employee_master t
LEFT JOIN winner u ON t.emp_id = u.emp_id
