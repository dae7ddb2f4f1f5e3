WITH feed AS (
    SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(received_at))) AS DATE) AS arrived FROM employee_updates
), runs AS (
    SELECT arrived AS run_month, count(DISTINCT update_id) AS updates FROM feed GROUP BY arrived
), winner AS (
    SELECT run_month, emp_id, salary, arrived
    FROM runs
    JOIN feed ON arrived <= run_month
    WHERE emp_id IS NOT NULL AND salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_month, emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), states AS (
    SELECT runs.run_month, coalesce(u.salary, t.salary) AS new_salary,
           lag(coalesce(u.salary, t.salary), 1, t.salary) OVER (PARTITION BY row_no ORDER BY runs.run_month) AS old_salary
    FROM (SELECT *, row_number() OVER () AS row_no FROM employees) t
    JOIN runs ON true
    LEFT JOIN winner u ON t.emp_id = u.emp_id AND runs.run_month = u.run_month
)
SELECT run_month, updates,
       (SELECT count(*) FROM winner w WHERE w.run_month = r.run_month AND arrived = r.run_month) AS new_winners,
       (SELECT count(*) FROM states s WHERE s.run_month = r.run_month AND new_salary <> old_salary) AS changed_rows,
       (SELECT CAST(coalesce(sum(new_salary), 0) AS BIGINT) FROM states s WHERE s.run_month = r.run_month) AS salary_total
FROM runs r
