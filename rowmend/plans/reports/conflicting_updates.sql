WITH stated AS (
    SELECT emp_id, changed_at, update_id, 'name' AS column_name, name AS value FROM employee_updates
    UNION
    SELECT emp_id, changed_at, update_id, 'salary', CAST(salary AS VARCHAR) FROM employee_updates
    UNION
    SELECT emp_id, changed_at, update_id, 'department', department FROM employee_updates
)
SELECT emp_id, changed_at, column_name,
       count(DISTINCT value) AS distinct_values, count(*) AS updates, max(update_id) AS last_update_id
FROM stated
WHERE emp_id IS NOT NULL AND changed_at IS NOT NULL AND value IS NOT NULL
GROUP BY emp_id, changed_at, column_name
HAVING count(DISTINCT value) > 1
