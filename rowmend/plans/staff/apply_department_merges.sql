WITH RECURSIVE links AS (
    SELECT department AS id, merged_into AS successor FROM departments WHERE merged_into IS NOT NULL
), walk AS (
    SELECT id AS origin, successor AS reached, 1 AS hops, [id] AS passed FROM links
    UNION ALL
    SELECT origin, successor, hops + 1, list_append(passed, id)
    FROM walk
    JOIN links ON reached = id
    WHERE NOT list_contains(passed, id)
), ends AS (
    SELECT * FROM walk WHERE reached NOT IN (SELECT id FROM links)
)
SELECT record_id, t.department AS old_department, coalesce(reached, t.department) AS department,
       coalesce(hops, 0) AS hops, id IS NOT NULL AND reached IS NULL AS circular
FROM employee_master t
LEFT JOIN links ON t.department = id
LEFT JOIN ends ON t.department = origin
