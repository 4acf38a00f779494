WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
)
SELECT order_id, year_month, client_company_id, count(*) AS line_count,
       sum(weighted)::DECIMAL(22, 5) AS weighted_hours,
       sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2))::DECIMAL(31, 2) AS net_huf
FROM counted l JOIN job_order USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM invoice_line b JOIN invoice i USING (invoice_id)
                  WHERE b.order_id = l.order_id
                    AND l.work_date BETWEEN i.period_start AND i.period_end)
GROUP BY ALL
