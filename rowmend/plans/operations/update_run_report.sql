WITH winner AS (
    SELECT * FROM employee_updates
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT count(*) AS target_rows,
       (SELECT count(*) FROM employee_updates) AS update_rows,
       (SELECT count(*) FROM employee_updates WHERE emp_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM winner) AS update_keys,
       (SELECT count(*) FROM winner ANTI JOIN employee_master USING (emp_id)) AS unmatched_keys,
       count(u.emp_id) AS matched_rows,
       count(*) FILTER (
           coalesce(u.name, t.name) IS DISTINCT FROM t.name
           OR coalesce(u.salary, t.salary) IS DISTINCT FROM t.salary
           OR coalesce(u.department, t.department) IS DISTINCT FROM t.department
       ) AS changed_rows,
       count(*) AS written_rows
FROM employee_master t
LEFT JOIN winner u ON t.emp_id = u.emp_id
