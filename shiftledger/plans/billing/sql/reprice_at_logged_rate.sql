WITH counted AS (
    SELECT l.*, t.employee_id, l.hours * [1, 1.25, 1.5, 2][l.pay_type_id] AS weighted,
           strftime(l.work_date, '%Y-%m') AS year_month
    FROM timesheet_line l
    JOIN timesheet t USING (timesheet_id)
    WHERE l.pay_type_id BETWEEN 1 AND 4
),
entries AS (
    SELECT * FROM change_log WHERE schema_name = 'ops' AND table_name = 'Order'
),
rates AS MATERIALIZED (
    SELECT key_value, change_log_id, change_at::DATE AS day,
           try((new_data ->> 'HourlyRateHuf')::DECIMAL(12, 2)) AS rate
    FROM entries
),
priced AS (
    SELECT l.*, o.hourly_rate_huf,
           coalesce((SELECT arg_max(rate, change_log_id) FROM rates r
                     WHERE r.key_value = 'OrderId=' || l.order_id AND r.day <= l.work_date),
                    o.hourly_rate_huf) AS logged_rate
    FROM counted l JOIN job_order o USING (order_id)
)
SELECT order_id, year_month, count(*) FILTER (logged_rate != hourly_rate_huf) AS repriced_lines,
       sum(round(weighted::DECIMAL(20, 4) * hourly_rate_huf, 2))::DECIMAL(31, 2) AS current_net_huf,
       sum(round(weighted::DECIMAL(20, 4) * logged_rate, 2))::DECIMAL(31, 2) AS logged_net_huf
FROM priced
GROUP BY ALL
HAVING repriced_lines > 0
