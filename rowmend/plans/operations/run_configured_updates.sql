WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), correction AS (
    SELECT * FROM payroll_corrections
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, pay_period, pay_code ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT 'staff' AS job_name, 'ok' AS status, count(*) AS written_rows,
       count(*) FILTER (
           coalesce(u.name, t.name) IS DISTINCT FROM t.name
           OR coalesce(u.salary, t.salary) IS DISTINCT FROM t.salary
           OR coalesce(u.department, t.department) IS DISTINCT FROM t.department
       ) AS changed_rows
FROM employees t
LEFT JOIN winner u ON t.emp_id = u.emp_id
UNION ALL
SELECT 'broken', 'failed', NULL, NULL
UNION ALL
SELECT 'payroll', 'ok', count(*),
       count(u.emp_id) FILTER (u.amount IS DISTINCT FROM t.amount OR u.memo IS DISTINCT FROM t.memo)
FROM payroll_entries t
LEFT JOIN correction u ON t.emp_id = u.emp_id AND t.pay_period = u.pay_period AND t.pay_code = u.pay_code
UNION ALL
SELECT 'sites', 'ok', count(*), count(u.site) FILTER (t.site IS NULL)
FROM employee_master t
LEFT JOIN departments u ON t.department = u.department
