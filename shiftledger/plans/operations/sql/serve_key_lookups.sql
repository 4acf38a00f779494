WITH entries (table_name, key_column, key_value, row_id) AS (
    SELECT 'employee', 'person_id', person_id, employee_id FROM employee
    UNION ALL SELECT 'employee', 'employee_status_id', employee_status_id, employee_id FROM employee
    UNION ALL SELECT 'client_site', 'client_company_id', client_company_id, client_site_id FROM client_site
    UNION ALL SELECT 'job_order', 'client_company_id', client_company_id, order_id FROM job_order
    UNION ALL SELECT 'job_order', 'client_site_id', client_site_id, order_id FROM job_order
    UNION ALL SELECT 'job_order', 'order_status_id', order_status_id, order_id FROM job_order
    UNION ALL SELECT 'job_assignment', 'order_id', order_id, assignment_id FROM job_assignment
    UNION ALL SELECT 'job_assignment', 'employee_id', employee_id, assignment_id FROM job_assignment
    UNION ALL SELECT 'timesheet', 'employee_id', employee_id, timesheet_id FROM timesheet
    UNION ALL SELECT 'timesheet_line', 'timesheet_id', timesheet_id, timesheet_line_id FROM timesheet_line
    UNION ALL SELECT 'invoice', 'client_company_id', client_company_id, invoice_id FROM invoice
    UNION ALL SELECT 'invoice_line', 'invoice_id', invoice_id, invoice_line_id FROM invoice_line
)
SELECT table_name, key_column, key_value,
       count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM entries
GROUP BY table_name, key_column, key_value
