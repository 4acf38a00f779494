WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
staffed AS (
    SELECT o.*,
           (SELECT count(*) FROM job_assignment a
            WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS assigned_count
    FROM job_order o
),
fill AS (
    SELECT c.name AS client_company, headcount_requested, assigned_count
    FROM staffed JOIN client_company c USING (client_company_id)
),
roster AS (
    SELECT c.name AS client_company, a.start_date, a.end_date
    FROM job_assignment a
    JOIN employee e USING (employee_id)
    JOIN person p USING (person_id)
    JOIN job_order o USING (order_id)
    JOIN client_company c USING (client_company_id)
    JOIN client_site s USING (client_site_id)
    WHERE a.assignment_status_id = 2 AND o.job_role_id BETWEEN 1 AND 6
),
billing AS (
    SELECT c.name AS client_company, year_month, sum(weighted)::DECIMAL(22, 5) AS billable_hours,
           sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2))::DECIMAL(31, 2) AS net_huf
    FROM counted
    LEFT JOIN job_order USING (order_id)
    LEFT JOIN client_company c USING (client_company_id)
    GROUP BY ALL
)
SELECT 'readonly' AS audience, 'active_assignments' AS dataset, count(*) AS row_count,
       NULL::DECIMAL(38, 2) AS control_total
FROM roster
UNION ALL SELECT 'readonly', 'order_fill_rate', count(*), sum(assigned_count)::BIGINT FROM fill
UNION ALL SELECT 'readonly', 'billable_hours_monthly', count(*), sum(net_huf) FROM billing
UNION ALL SELECT 'payroll', 'timesheet', count(*), NULL FROM timesheet
UNION ALL SELECT 'payroll', 'timesheet_line', count(*), sum(hours) FROM timesheet_line
UNION ALL SELECT 'finance', 'invoice', count(*), sum(total_net_huf) FROM invoice
UNION ALL
SELECT 'finance', 'invoice_line', count(*), sum(round(quantity::DECIMAL(20, 2) * unit_price_huf, 2))
FROM invoice_line
