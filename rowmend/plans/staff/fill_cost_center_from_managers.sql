WITH RECURSIVE newest AS (
    SELECT * FROM employee_master
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY record_id DESC) = 1
), climb AS (
    SELECT record_id, cost_center, record_id AS source_record_id, 0 AS hops, manager_id, [record_id] AS passed
    FROM employee_master
    UNION ALL
    SELECT c.record_id, m.cost_center, m.record_id, hops + 1, m.manager_id, list_append(passed, m.record_id)
    FROM climb c
    JOIN newest m ON c.manager_id = m.emp_id
    WHERE c.cost_center IS NULL AND NOT list_contains(passed, m.record_id)
)
SELECT t.record_id, c.cost_center, c.source_record_id, c.hops
FROM employee_master t
LEFT JOIN climb c ON t.record_id = c.record_id AND c.cost_center IS NOT NULL
