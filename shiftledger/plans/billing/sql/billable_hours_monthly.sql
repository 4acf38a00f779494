WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
)
SELECT c.name AS client_company, year_month, sum(weighted)::DECIMAL(22, 5) AS billable_hours,
       sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2))::DECIMAL(31, 2) AS net_huf
FROM counted
LEFT JOIN job_order USING (order_id)
LEFT JOIN client_company c USING (client_company_id)
GROUP BY ALL
