WITH listed AS (
    SELECT *, [translate(c, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR c IN column_names] AS named
    FROM update_batches
    WHERE update_mode IN ('patch', 'fill_null', 'replace') AND column_names IS NOT NULL
), applied AS (
    SELECT u.*, update_mode, named, row_number() OVER (ORDER BY loaded_at, batch_id, update_id) AS turn
    FROM (SELECT DISTINCT update_id, batch_id, emp_id, name, salary, department FROM employee_updates) u
    JOIN listed USING (batch_id)
    WHERE len([c FOR c IN named IF c IS NULL OR c NOT IN ('emp_id', 'name', 'salary', 'department')]) = 0
), steps AS (
    SELECT emp_id,
           list({'mode': update_mode, 'value': name} ORDER BY turn)
               FILTER (list_contains(named, 'name')) AS name_steps,
           list({'mode': update_mode, 'value': salary} ORDER BY turn)
               FILTER (list_contains(named, 'salary')) AS salary_steps,
           list({'mode': update_mode, 'value': department} ORDER BY turn)
               FILTER (list_contains(named, 'department')) AS department_steps
    FROM applied
    GROUP BY emp_id
)
SELECT t.record_id, t.emp_id,
       list_reduce(
           list_prepend({'mode': '', 'value': t.name}, coalesce(u.name_steps, [])),
           lambda held, step: CASE WHEN step.mode = 'replace'
                                     OR step.mode = 'patch' AND step.value IS NOT NULL
                                     OR step.mode = 'fill_null' AND held.value IS NULL THEN step ELSE held END
       ).value AS name,
       list_reduce(
           list_prepend({'mode': '', 'value': t.salary}, coalesce(u.salary_steps, [])),
           lambda held, step: CASE WHEN step.mode = 'replace'
                                     OR step.mode = 'patch' AND step.value IS NOT NULL
                                     OR step.mode = 'fill_null' AND held.value IS NULL THEN step ELSE held END
       ).value AS salary,
       list_reduce(
           list_prepend({'mode': '', 'value': t.department}, coalesce(u.department_steps, [])),
           lambda held, step: CASE WHEN step.mode = 'replace'
                                     OR step.mode = 'patch' AND step.value IS NOT NULL
                                     OR step.mode = 'fill_null' AND held.value IS NULL THEN step ELSE held END
       ).value AS department
FROM employee_master t
LEFT JOIN steps u ON t.emp_id = u.emp_id
