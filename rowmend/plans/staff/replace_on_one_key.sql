WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.emp_id,
       CASE WHEN u.emp_id IS NULL THEN t.name ELSE u.name END AS name,
       CASE WHEN u.emp_id IS NULL THEN t.salary ELSE u.salary END AS salary,
       CASE WHEN u.emp_id IS NULL THEN t.department ELSE u.department END AS department
FROM employees t
LEFT JOIN winner u ON t.emp_id = u.emp_id
