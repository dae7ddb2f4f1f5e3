WITH listed AS (
    SELECT *, [translate(c, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR c IN column_names] AS named
    FROM update_batches
), judged AS (
    SELECT batch_id, [c FOR c IN ['name', 'salary', 'department'] IF list_contains(named, c)] AS resolved,
           CASE WHEN coalesce(update_mode, '') NOT IN ('patch', 'fill_null', 'replace') THEN 'bad_mode'
                WHEN len([c FOR c IN named IF c IS NULL OR c NOT IN ('emp_id', 'name', 'salary', 'department')]) > 0
                    THEN 'unknown_column'
                WHEN len(resolved) = 0 THEN 'no_columns'
                ELSE 'ok' END AS status
    FROM listed
)
SELECT batch_id, status,
       CASE WHEN status = 'ok' THEN array_to_string(resolved, ',') END AS resolved_columns,
       (SELECT count(DISTINCT update_id) FROM employee_updates u WHERE u.batch_id = judged.batch_id) AS updates
FROM judged
