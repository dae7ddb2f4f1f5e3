WITH winner AS (
    SELECT * FROM payroll_corrections
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, pay_period, pay_code ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
    ) = 1
), totals AS (
    SELECT t.emp_id, CAST(sum(coalesce(u.amount, t.amount)) AS DECIMAL(18, 2)) AS total
    FROM payroll_entries t
    LEFT JOIN winner u ON t.emp_id = u.emp_id AND t.pay_period = u.pay_period AND t.pay_code = u.pay_code
    WHERE year(t.pay_period) = 2025
    GROUP BY t.emp_id
)
SELECT record_id, m.emp_id, coalesce(total, m.ytd_pay) AS ytd_pay,
       coalesce(total, m.ytd_pay) IS DISTINCT FROM m.ytd_pay AS changed
FROM employee_master m
LEFT JOIN totals ON m.emp_id = totals.emp_id
