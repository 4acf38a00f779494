SELECT employee_id, strftime(work_date, '%Y-%m') AS year_month,
       count(DISTINCT work_date)::INTEGER AS days_worked,
       sum(if(pay_type_id = 1, hours, 0))::DECIMAL(15, 2) AS normal_hours,
       sum(if(pay_type_id = 2, hours, 0))::DECIMAL(15, 2) AS night_hours,
       sum(if(pay_type_id = 3, hours, 0))::DECIMAL(15, 2) AS weekend_hours,
       sum(if(pay_type_id = 4, hours, 0))::DECIMAL(15, 2) AS holiday_hours,
       sum(hours * [1, 1.25, 1.5, 2][pay_type_id])::DECIMAL(22, 5) AS weighted_hours,
       sum(if(submitted_at IS NULL, hours, 0))::DECIMAL(15, 2) AS unsubmitted_hours,
       sum(if(submitted_at IS NOT NULL AND approved_at IS NULL, hours, 0))::DECIMAL(15, 2)
           AS unapproved_hours
FROM timesheet_line JOIN timesheet USING (timesheet_id)
WHERE pay_type_id BETWEEN 1 AND 4
GROUP BY ALL
