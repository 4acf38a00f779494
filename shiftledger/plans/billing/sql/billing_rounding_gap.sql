WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
per_order AS (
    SELECT client_company_id, year_month,
           sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2)) AS reported,
           round(round(greatest(sum(weighted), 0), 2) * hourly_rate_huf, 2) AS invoiced
    FROM counted JOIN job_order USING (order_id)
    GROUP BY order_id, year_month, client_company_id, hourly_rate_huf
)
SELECT client_company_id, year_month, sum(reported)::DECIMAL(31, 2) AS report_net_huf,
       sum(invoiced)::DECIMAL(31, 2) AS invoice_net_huf,
       sum(invoiced - reported)::DECIMAL(32, 2) AS gap_huf
FROM per_order
GROUP BY ALL
