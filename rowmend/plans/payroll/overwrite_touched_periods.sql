WITH winner AS (
    SELECT * FROM payroll_corrections
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, pay_period, pay_code ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT t.pay_period,
       count(*) AS row_count,
       count(*) FILTER (coalesce(u.amount, t.amount) IS DISTINCT FROM t.amount) AS changed_rows,
       changed_rows > 0 AS rewritten,
       CAST(sum(coalesce(u.amount, t.amount)) AS DECIMAL(28, 2)) AS amount_total
FROM payroll_entries t
LEFT JOIN winner u ON t.emp_id = u.emp_id AND t.pay_period = u.pay_period AND t.pay_code = u.pay_code
GROUP BY t.pay_period
