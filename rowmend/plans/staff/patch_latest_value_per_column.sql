WITH new_name AS (
    SELECT * FROM employee_updates
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), new_salary AS (
    SELECT * FROM employee_updates
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), new_department AS (
    SELECT * FROM employee_updates
    WHERE department IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id,
       coalesce(new_name.name, t.name) AS name,
       coalesce(new_salary.salary, t.salary) AS salary,
       coalesce(new_department.department, t.department) AS department,
       new_name.update_id AS name_update_id,
       new_salary.update_id AS salary_update_id,
       new_department.update_id AS department_update_id
FROM employee_master t
LEFT JOIN new_name ON t.emp_id = new_name.emp_id
LEFT JOIN new_salary ON t.emp_id = new_salary.emp_id
LEFT JOIN new_department ON t.emp_id = new_department.emp_id
