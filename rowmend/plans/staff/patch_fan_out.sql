SELECT t.emp_id,
       coalesce(u.name, t.name) AS name,
       coalesce(u.salary, t.salary) AS salary,
       coalesce(u.department, t.department) AS department,
       u.update_id
FROM employees t
LEFT JOIN employee_updates u ON t.emp_id = u.emp_id
