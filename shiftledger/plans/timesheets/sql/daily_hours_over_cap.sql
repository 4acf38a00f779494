SELECT employee_id, work_date, sum(hours)::DECIMAL(15, 2) AS total_hours, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, max(hours) AS largest_line
FROM timesheet_line JOIN timesheet USING (timesheet_id)
GROUP BY employee_id, work_date
HAVING sum(hours) > 24
