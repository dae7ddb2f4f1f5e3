WITH ranked AS (
    SELECT u.*, CASE source_system WHEN 'hr_core' THEN 1 WHEN 'payroll' THEN 2 WHEN 'directory' THEN 3 ELSE 4 END AS place
    FROM employee_updates u
    LEFT JOIN update_batches b ON u.batch_id = b.batch_id
), new_name AS (
    SELECT * FROM ranked
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY place, changed_at DESC NULLS LAST, update_id DESC) = 1
), new_salary AS (
    SELECT * FROM ranked
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY place, changed_at DESC NULLS LAST, update_id DESC) = 1
), new_department AS (
    SELECT * FROM ranked
    WHERE department IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY place, changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id,
       coalesce(new_name.name, t.name) AS name,
       coalesce(new_salary.salary, t.salary) AS salary,
       coalesce(new_department.department, t.department) AS department
FROM employee_master t
LEFT JOIN new_name ON t.emp_id = new_name.emp_id
LEFT JOIN new_salary ON t.emp_id = new_salary.emp_id
LEFT JOIN new_department ON t.emp_id = new_department.emp_id
