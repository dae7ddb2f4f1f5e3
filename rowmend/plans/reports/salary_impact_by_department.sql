WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), moves AS (
    SELECT t.department AS origin, coalesce(u.department, t.department) AS destination,
           t.salary AS old_salary, coalesce(u.salary, t.salary) AS new_salary
    FROM employees t
    LEFT JOIN winner u ON t.emp_id = u.emp_id
), earlier AS (
    SELECT origin AS department, count(*) AS n, count_if(origin <> destination) AS moved, sum(old_salary) AS cost
    FROM moves GROUP BY origin
), later AS (
    SELECT destination AS department, count(*) AS n, count_if(origin <> destination) AS moved, sum(new_salary) AS cost
    FROM moves GROUP BY destination
)
SELECT department, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CAST(coalesce(a.moved, 0) AS BIGINT) AS moved_in, CAST(coalesce(b.moved, 0) AS BIGINT) AS moved_out,
       CAST(coalesce(b.cost, 0) AS BIGINT) AS salary_before, CAST(coalesce(a.cost, 0) AS BIGINT) AS salary_after
FROM earlier b
FULL JOIN later a USING (department)
