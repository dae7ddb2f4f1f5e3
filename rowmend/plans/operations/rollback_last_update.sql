WITH early AS (
    SELECT * FROM employee_updates
    WHERE received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), late AS (
    SELECT * FROM employee_updates
    WHERE received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), patched AS (
    SELECT t.emp_id,
           coalesce(u.name, t.name) AS name,
           coalesce(u.salary, t.salary) AS salary,
           coalesce(u.department, t.department) AS department
    FROM employees t
    LEFT JOIN early u ON t.emp_id = u.emp_id
)
SELECT 'before_rollback' AS phase, t.emp_id,
       CASE WHEN u.emp_id IS NULL THEN t.name ELSE u.name END AS name,
       CASE WHEN u.emp_id IS NULL THEN t.salary ELSE u.salary END AS salary,
       CASE WHEN u.emp_id IS NULL THEN t.department ELSE u.department END AS department
FROM patched t
LEFT JOIN late u ON t.emp_id = u.emp_id
UNION ALL
SELECT 'after_rollback', * FROM patched
