WITH winner AS (
    SELECT * FROM payroll_corrections
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, pay_period, pay_code ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT t.emp_id, t.pay_period, t.pay_code,
       CASE WHEN u.emp_id IS NULL THEN t.amount ELSE u.amount END AS amount,
       CASE WHEN u.emp_id IS NULL THEN t.hours_worked ELSE u.hours_worked END AS hours_worked,
       CASE WHEN u.emp_id IS NULL THEN t.booking ELSE u.booking END AS booking,
       CASE WHEN u.emp_id IS NULL THEN t.pay_tags ELSE u.pay_tags END AS pay_tags,
       CASE WHEN u.emp_id IS NULL THEN t.memo ELSE u.memo END AS memo
FROM payroll_entries t
LEFT JOIN winner u ON t.emp_id = u.emp_id AND t.pay_period = u.pay_period AND t.pay_code = u.pay_code
