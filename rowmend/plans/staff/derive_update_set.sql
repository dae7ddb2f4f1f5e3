WITH newest AS (
    SELECT * FROM employee_master
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY record_id DESC) = 1
)
SELECT t.emp_id,
       max(u.name) FILTER (u.name <> t.name) AS name,
       max(u.salary) FILTER (u.salary <> t.salary) AS salary,
       max(u.department) FILTER (u.department <> t.department) AS department
FROM employees t
JOIN newest u ON t.emp_id = u.emp_id
WHERE u.name <> t.name OR u.salary <> t.salary OR u.department <> t.department
GROUP BY t.emp_id
