WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
priced AS (
    SELECT client_company_id, year_month, weighted,
           round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2) AS net,
           l.created_at < TIMESTAMP '2025-11-01' AS early
    FROM counted l JOIN job_order USING (order_id)
)
SELECT client_company_id, year_month, if(bool_or(early), 'updated', 'inserted') AS action,
       count(*) FILTER (NOT early) AS new_lines,
       (sum(weighted) FILTER (early))::DECIMAL(22, 5) AS hours_before,
       sum(weighted)::DECIMAL(22, 5) AS hours_after,
       (sum(net) FILTER (early))::DECIMAL(31, 2) AS net_before,
       sum(net)::DECIMAL(31, 2) AS net_after
FROM priced
GROUP BY client_company_id, year_month
HAVING new_lines > 0
