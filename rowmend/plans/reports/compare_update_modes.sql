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
), outcomes AS (
    SELECT 'patch' AS update_mode, column_name, stored, coalesce(offered, stored) AS result FROM pairs
    UNION ALL
    SELECT 'fill_null', column_name, stored, coalesce(stored, offered) FROM pairs
    UNION ALL
    SELECT 'replace', column_name, stored, CASE WHEN update_id IS NULL THEN stored ELSE offered END FROM pairs
), lines AS (
    SELECT update_mode, unnest(['name', 'salary', 'department']) AS column_name
    FROM (VALUES ('patch'), ('fill_null'), ('replace')) modes(update_mode)
)
SELECT update_mode, column_name,
       count(*) FILTER (stored IS NULL AND result IS NOT NULL) AS filled,
       count(*) FILTER (stored <> result) AS overwritten,
       count(*) FILTER (stored IS NOT NULL AND result IS NULL) AS cleared,
       count(outcomes.column_name) FILTER (stored IS NOT DISTINCT FROM result) AS unchanged
FROM lines
LEFT JOIN outcomes USING (update_mode, column_name)
GROUP BY update_mode, column_name
