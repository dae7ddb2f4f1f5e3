WITH winner AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), pairs AS (
    SELECT t.record_id, 'name' AS column_name, t.emp_id, u.update_id,
           CAST(t.name AS VARCHAR) AS stored, CAST(u.name AS VARCHAR) AS offered
    FROM employee_master t LEFT JOIN winner u ON t.emp_id = u.emp_id
    UNION ALL
    SELECT t.record_id, 'salary' AS column_name, t.emp_id, u.update_id,
           CAST(t.salary AS VARCHAR) AS stored, CAST(u.salary AS VARCHAR) AS offered
    FROM employee_master t LEFT JOIN winner u ON t.emp_id = u.emp_id
    UNION ALL
    SELECT t.record_id, 'department' AS column_name, t.emp_id, u.update_id,
           CAST(t.department AS VARCHAR) AS stored, CAST(u.department AS VARCHAR) AS offered
    FROM employee_master t LEFT JOIN winner u ON t.emp_id = u.emp_id
)
SELECT record_id, column_name, emp_id, stored AS old_value, offered AS new_value, update_id
FROM pairs
WHERE offered IS NOT NULL AND offered IS DISTINCT FROM stored
