WITH agreed AS (
    SELECT emp_id, min(salary) AS salary FROM salary_updates GROUP BY emp_id HAVING count(DISTINCT salary) = 1
)
SELECT t.emp_id, t.name, coalesce(u.salary, t.salary) AS salary, t.department
FROM employees t
LEFT JOIN agreed u ON t.emp_id = u.emp_id
