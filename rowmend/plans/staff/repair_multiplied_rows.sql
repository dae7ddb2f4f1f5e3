WITH counted AS (
    SELECT emp_id, name, salary, department, count(*) AS n FROM employees GROUP BY ALL
)
SELECT emp_id, name, salary, department,
       CAST(sum(n) OVER (PARTITION BY emp_id) AS BIGINT) AS copies,
       count(*) OVER (PARTITION BY emp_id) AS variants
FROM counted
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY n DESC, salary DESC, name, department) = 1
