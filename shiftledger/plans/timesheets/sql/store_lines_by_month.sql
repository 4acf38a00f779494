SELECT strftime(work_date, '%Y-%m') AS year_month, count(*) AS line_count,
       sum(hours)::DECIMAL(15, 2) AS total_hours, count(DISTINCT timesheet_id) AS timesheet_count,
       min(timesheet_line_id) AS first_line_id, max(timesheet_line_id) AS last_line_id
FROM timesheet_line
GROUP BY ALL
