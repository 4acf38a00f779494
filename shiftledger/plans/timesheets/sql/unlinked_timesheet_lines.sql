SELECT timesheet_line_id, employee_id, work_date, hours, pay_type_id, order_id, assignment_id
FROM timesheet_line JOIN timesheet USING (timesheet_id)
WHERE order_id IS NULL OR assignment_id IS NULL
