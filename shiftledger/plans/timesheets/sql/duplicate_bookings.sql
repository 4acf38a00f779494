SELECT timesheet_line_id, min(timesheet_line_id) OVER alike AS original_line_id,
       employee_id, work_date, hours, count(*) OVER alike AS copies
FROM timesheet_line JOIN timesheet USING (timesheet_id)
WINDOW alike AS (PARTITION BY employee_id, work_date, hours, pay_type_id, order_id)
QUALIFY timesheet_line_id != original_line_id
