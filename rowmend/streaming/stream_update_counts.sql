SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day,
       coalesce(source_system, 'unlisted') AS source_system,
       count(*) AS updates,
       count(*) FILTER (emp_id IS NULL OR emp_id NOT IN (SELECT emp_id FROM employees)) AS unmatched,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late
FROM (SELECT DISTINCT * FROM employee_updates)
LEFT JOIN update_batches USING (batch_id)
GROUP BY ALL
