WITH fields AS (
    SELECT line_id, body,
           regexp_full_match(body, pattern) AS sound,
           [regexp_extract(body, pattern, 1), regexp_extract(body, pattern, 2),
            regexp_extract(body, pattern, 3), regexp_extract(body, pattern, 4)] AS raw
    FROM (
        SELECT *, '^' || repeat('("(?:[^"]|"")*"|[^",\r\n]*),', 3) || '("(?:[^"]|"")*"|[^",\r\n]*)$' AS pattern
        FROM update_lines
        WHERE file_format = 'csv'
    )
), unquoted AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN raw] AS v
    FROM fields
), judged AS (
    SELECT line_id, v[1] AS emp_id, v[2] AS name, TRY_CAST(v[3] AS INTEGER) AS salary, v[4] AS department,
           CASE WHEN coalesce(body, '') = '' THEN 'blank'
                WHEN body = 'emp_id,name,salary,department' THEN 'header'
                WHEN NOT sound THEN 'malformed'
                WHEN v[1] IS NULL THEN 'no_key'
                WHEN v[3] IS NOT NULL AND (NOT regexp_full_match(v[3], '-?[0-9]+') OR salary IS NULL) THEN 'bad_salary'
                ELSE 'ok' END AS status
    FROM unquoted
), winner AS (
    SELECT * FROM judged
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY line_id DESC) = 1
)
SELECT t.emp_id,
       coalesce(u.name, t.name) AS name,
       coalesce(u.salary, t.salary) AS salary,
       coalesce(u.department, t.department) AS department
FROM employees t
LEFT JOIN winner u ON t.emp_id = u.emp_id
