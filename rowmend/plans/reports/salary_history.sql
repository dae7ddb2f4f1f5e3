WITH instants AS (
    SELECT * FROM employee_updates
    WHERE emp_id IS NOT NULL AND salary IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY salary IS DISTINCT FROM lag(salary) OVER (PARTITION BY emp_id ORDER BY changed_at)
)
SELECT emp_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY emp_id ORDER BY changed_at) AS valid_to,
       salary, update_id
FROM starts
