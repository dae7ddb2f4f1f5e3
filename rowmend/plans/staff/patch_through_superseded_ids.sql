WITH RECURSIVE newest AS (
    SELECT * FROM employee_master
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY record_id DESC) = 1
), links AS (
    SELECT emp_id AS id, superseded_by AS successor FROM newest WHERE superseded_by IS NOT NULL
), walk AS (
    SELECT id AS origin, successor AS reached, 1 AS hops, [id] AS passed FROM links
    UNION ALL
    SELECT origin, successor, hops + 1, list_append(passed, id)
    FROM walk
    JOIN links ON reached = id
    WHERE NOT list_contains(passed, id)
), ends AS (
    SELECT * FROM walk WHERE reached NOT IN (SELECT id FROM links)
), sent AS (
    SELECT u.*, coalesce(reached, emp_id) AS final_id FROM employee_updates u LEFT JOIN ends ON emp_id = origin
), winner AS (
    SELECT * FROM sent
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY final_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT t.record_id, t.emp_id, coalesce(reached, t.emp_id) AS final_emp_id,
       coalesce(u.salary, t.salary) AS salary, u.update_id
FROM employee_master t
LEFT JOIN ends ON t.emp_id = origin
LEFT JOIN winner u ON u.final_id = coalesce(reached, t.emp_id)
