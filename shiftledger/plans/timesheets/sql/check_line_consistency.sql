SELECT timesheet_line_id, 'outside_timesheet' AS finding
FROM timesheet_line JOIN timesheet USING (timesheet_id)
WHERE work_date < period_start OR work_date > period_end
UNION ALL
SELECT timesheet_line_id, 'outside_order'
FROM timesheet_line JOIN job_order USING (order_id)
WHERE work_date < start_date OR work_date > end_date
UNION ALL
SELECT timesheet_line_id, 'outside_assignment'
FROM timesheet_line JOIN job_assignment USING (assignment_id)
WHERE work_date < start_date OR work_date > end_date
UNION ALL
SELECT timesheet_line_id, 'other_order'
FROM timesheet_line l JOIN job_assignment a USING (assignment_id)
WHERE l.order_id != a.order_id
UNION ALL
SELECT timesheet_line_id, 'other_employee'
FROM timesheet_line JOIN timesheet t USING (timesheet_id) JOIN job_assignment a USING (assignment_id)
WHERE t.employee_id != a.employee_id
