WITH winner AS (
    SELECT * FROM payroll_corrections
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, pay_period, pay_code ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT t.emp_id, t.pay_period, t.pay_code,
       coalesce(u.amount, t.amount) AS amount,
       coalesce(u.hours_worked, t.hours_worked) AS hours_worked,
       coalesce(u.booking, t.booking) AS booking,
       coalesce(u.pay_tags, t.pay_tags) AS pay_tags,
       coalesce(u.memo, t.memo) AS memo
FROM payroll_entries t
LEFT JOIN winner u ON t.emp_id = u.emp_id AND t.pay_period = u.pay_period AND t.pay_code = u.pay_code
