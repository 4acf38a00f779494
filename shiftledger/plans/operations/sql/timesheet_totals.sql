SELECT timesheet_id, employee_id, period_start, period_end,
       count(timesheet_line_id) AS line_count,
       coalesce(sum(hours), 0)::DECIMAL(15,2) AS total_hours,
       count(*) FILTER (work_date NOT BETWEEN period_start AND period_end) AS outside_period,
       count(*) FILTER (l.created_at > t.approved_at) AS booked_after_approval
FROM timesheet t LEFT JOIN timesheet_line l USING (timesheet_id)
GROUP BY timesheet_id, employee_id, period_start, period_end
