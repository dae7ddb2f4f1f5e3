WITH present AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM employee_master) ON COLUMNS(*) INTO NAME column_name VALUE present_rows
), empty AS (
    UNPIVOT (SELECT count(CASE WHEN CAST(COLUMNS(*) AS VARCHAR) = '' THEN 1 END) FROM employee_master)
    ON COLUMNS(*) INTO NAME column_name VALUE empty_rows
)
SELECT column_name, ordinal_position AS column_no,
       (SELECT count(*) FROM employee_master) - present_rows AS null_rows,
       empty_rows, present_rows - empty_rows AS value_rows
FROM information_schema.columns
JOIN present USING (column_name)
JOIN empty USING (column_name)
WHERE table_name = 'employee_master'
