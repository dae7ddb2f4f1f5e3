WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), patched AS (
    SELECT t.emp_id,
           coalesce(u.name, t.name) AS name,
           coalesce(u.salary, t.salary) AS salary,
           coalesce(u.department, t.department) AS department
    FROM employees t
    LEFT JOIN winner u ON t.emp_id = u.emp_id
)
SELECT *, 'added' AS change, count(*) AS copies FROM (FROM patched EXCEPT ALL FROM employees) GROUP BY ALL
UNION ALL
SELECT *, 'removed', count(*) FROM (FROM employees EXCEPT ALL FROM patched) GROUP BY ALL
