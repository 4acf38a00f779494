WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
)
SELECT CASE WHEN job_role_id IS NOT NULL THEN 'role' WHEN client_site_id IS NOT NULL THEN 'site'
            WHEN client_company_id IS NOT NULL THEN 'client' ELSE 'total' END AS level,
       client_company_id, client_site_id, job_role_id,
       sum(weighted)::DECIMAL(22, 5) AS billable_hours,
       sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2))::DECIMAL(31, 2) AS net_huf,
       count(DISTINCT employee_id) AS workers
FROM counted JOIN job_order USING (order_id)
GROUP BY ROLLUP (client_company_id, client_site_id, job_role_id)
HAVING count(*) > 0
