WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), staff AS (
    SELECT 'hr' AS dataset_name, record_id, emp_id, name, salary, department FROM employee_master
    UNION ALL
    SELECT 'directory', NULL, emp_id, name, salary, department FROM employees
)
SELECT t.dataset_name, t.record_id, t.emp_id,
       coalesce(u.name, t.name) AS name,
       coalesce(u.salary, t.salary) AS salary,
       coalesce(u.department, t.department) AS department
FROM staff t
LEFT JOIN winner u ON t.emp_id = u.emp_id
