WITH repeated AS (
    SELECT emp_id, count(*) AS update_rows, count(DISTINCT (name, salary, department)) AS distinct_values
    FROM employee_updates
    WHERE emp_id IS NOT NULL
    GROUP BY emp_id
    HAVING count(*) > 1
), stored AS (
    SELECT emp_id, count(*) AS n FROM employees GROUP BY emp_id
)
SELECT repeated.*, coalesce(n, 0) AS target_rows, coalesce(n, 0) * (update_rows - 1) AS extra_rows
FROM repeated
LEFT JOIN stored ON repeated.emp_id = stored.emp_id
