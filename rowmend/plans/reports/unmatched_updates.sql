WITH sent AS (
    SELECT DISTINCT update_id, emp_id, batch_id,
           translate(trim(emp_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS near
    FROM employee_updates
), stored AS (
    SELECT emp_id,
           translate(trim(emp_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS near
    FROM employees
)
SELECT update_id, emp_id, batch_id,
       CASE WHEN coalesce(near, '') = '' THEN 'no_key'
            WHEN near IN (SELECT near FROM stored) THEN 'near_key'
            ELSE 'unknown_key' END AS cause
FROM sent
ANTI JOIN stored USING (emp_id)
