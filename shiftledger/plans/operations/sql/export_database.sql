SELECT 'person' AS table_name, count(*) AS row_count FROM person
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'client_company', count(*) FROM client_company
UNION ALL SELECT 'client_site', count(*) FROM client_site
UNION ALL SELECT 'job_order', count(*) FROM job_order
UNION ALL SELECT 'job_assignment', count(*) FROM job_assignment
UNION ALL SELECT 'timesheet', count(*) FROM timesheet
UNION ALL SELECT 'timesheet_line', count(*) FROM timesheet_line
UNION ALL SELECT 'invoice', count(*) FROM invoice
UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
UNION ALL SELECT 'change_log', count(*) FROM change_log
