WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), staged AS (
    SELECT 'patch' AS update_mode, t.emp_id,
           coalesce(u.name, t.name) AS name,
           coalesce(u.salary, t.salary) AS salary,
           coalesce(u.department, t.department) AS department
    FROM employees t
    LEFT JOIN winner u ON t.emp_id = u.emp_id
    UNION ALL
    SELECT 'replace', t.emp_id,
           CASE WHEN u.emp_id IS NULL THEN t.name ELSE u.name END,
           CASE WHEN u.emp_id IS NULL THEN t.salary ELSE u.salary END,
           CASE WHEN u.emp_id IS NULL THEN t.department ELSE u.department END
    FROM employees t
    LEFT JOIN winner u ON t.emp_id = u.emp_id
), counted AS (
    SELECT modes.update_mode,
           abs(count(s.update_mode) - (SELECT count(*) FROM employees)) AS row_count,
           count(s.update_mode) - count(emp_id) AS emp_id_not_null,
           count(s.update_mode) - count(name) AS name_not_null,
           count(s.update_mode) - count(salary) AS salary_not_null,
           count(s.update_mode) - count(department) AS department_not_null
    FROM (VALUES ('patch'), ('replace')) modes(update_mode)
    LEFT JOIN staged s ON modes.update_mode = s.update_mode
    GROUP BY modes.update_mode
)
SELECT *, max(violations) OVER (PARTITION BY update_mode) = 0 AS published
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE update_mode) INTO NAME check_name VALUE violations)
