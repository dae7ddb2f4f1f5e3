WITH agreed AS (
    SELECT emp_id, min(salary) AS salary FROM salary_updates GROUP BY emp_id HAVING count(DISTINCT salary) = 1
), winner AS (
    SELECT * FROM employee_updates
    WHERE department IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.emp_id, t.name, coalesce(a.salary, t.salary) AS salary, coalesce(u.department, t.department) AS department
FROM employees t
LEFT JOIN agreed a ON t.emp_id = a.emp_id
LEFT JOIN winner u ON t.emp_id = u.emp_id
