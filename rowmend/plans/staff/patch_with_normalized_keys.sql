WITH keyed AS (
    SELECT *, translate(trim(emp_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
    FROM employee_updates
), winner AS (
    SELECT * FROM keyed
    WHERE salary IS NOT NULL AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id, coalesce(u.salary, t.salary) AS salary, u.update_id
FROM employee_master t
LEFT JOIN winner u
    ON u.id = translate(trim(t.emp_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
