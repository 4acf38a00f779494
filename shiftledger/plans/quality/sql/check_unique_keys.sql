WITH held(table_name, rule, row_id, value) AS (
    SELECT 'person', 'person_id', person_id, person_id::VARCHAR
    FROM person
    UNION ALL
    SELECT 'employee', 'employee_id', employee_id, employee_id::VARCHAR
    FROM employee
    UNION ALL
    SELECT 'client_company', 'client_company_id', client_company_id, client_company_id::VARCHAR
    FROM client_company
    UNION ALL
    SELECT 'client_site', 'client_site_id', client_site_id, client_site_id::VARCHAR
    FROM client_site
    UNION ALL
    SELECT 'job_order', 'order_id', order_id, order_id::VARCHAR
    FROM job_order
    UNION ALL
    SELECT 'job_assignment', 'assignment_id', assignment_id, assignment_id::VARCHAR
    FROM job_assignment
    UNION ALL
    SELECT 'timesheet', 'timesheet_id', timesheet_id, timesheet_id::VARCHAR
    FROM timesheet
    UNION ALL
    SELECT 'timesheet_line', 'timesheet_line_id', timesheet_line_id, timesheet_line_id::VARCHAR
    FROM timesheet_line
    UNION ALL
    SELECT 'invoice', 'invoice_id', invoice_id, invoice_id::VARCHAR
    FROM invoice
    UNION ALL
    SELECT 'invoice_line', 'invoice_line_id', invoice_line_id, invoice_line_id::VARCHAR
    FROM invoice_line
    UNION ALL
    SELECT 'change_log', 'change_log_id', change_log_id, change_log_id::VARCHAR
    FROM change_log
    UNION ALL
    SELECT 'write_request', 'request_id', request_id, request_id::VARCHAR
    FROM write_request
    UNION ALL
    SELECT 'employee', 'person_id', employee_id, person_id::VARCHAR
    FROM employee
    UNION ALL
    SELECT 'employee', 'employee_number', employee_id, lower(rtrim(employee_number, ' '))
    FROM employee
    UNION ALL
    SELECT 'client_company', 'name', client_company_id, lower(rtrim(name, ' '))
    FROM client_company
    UNION ALL
    SELECT 'client_site', 'client_company_id,site_name', client_site_id,
           client_company_id || ' ' || lower(rtrim(site_name, ' '))
    FROM client_site
    UNION ALL
    SELECT 'job_order', 'order_number', order_id, lower(rtrim(order_number, ' '))
    FROM job_order
    UNION ALL
    SELECT 'invoice', 'invoice_number', invoice_id, lower(rtrim(invoice_number, ' '))
    FROM invoice
)
SELECT DISTINCT table_name, rule, row_id, count(*) OVER alike AS copies,
       min(row_id) OVER alike AS first_row_id
FROM held
WINDOW alike AS (PARTITION BY table_name, rule, value)
QUALIFY copies > 1
