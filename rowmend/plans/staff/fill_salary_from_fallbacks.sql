WITH listed AS (
    SELECT emp_id, min(salary) AS salary FROM salary_updates GROUP BY emp_id HAVING count(DISTINCT salary) = 1
), narrow AS (
    SELECT emp_id, min(salary) AS salary FROM employees GROUP BY emp_id HAVING count(DISTINCT salary) = 1
), medians AS (
    SELECT department, list(salary ORDER BY salary)[(count(*) + 1) // 2] AS salary
    FROM employee_master
    WHERE salary IS NOT NULL
    GROUP BY department
)
SELECT t.record_id, t.emp_id, coalesce(t.salary, l.salary, n.salary, m.salary) AS salary,
       CASE WHEN t.salary IS NOT NULL THEN 'stored'
            WHEN l.salary IS NOT NULL THEN 'salary_updates'
            WHEN n.salary IS NOT NULL THEN 'employees'
            WHEN m.salary IS NOT NULL THEN 'department'
            ELSE 'none' END AS salary_source
FROM employee_master t
LEFT JOIN listed l ON t.emp_id = l.emp_id
LEFT JOIN narrow n ON t.emp_id = n.emp_id
LEFT JOIN medians m ON t.department = m.department
