SELECT 'employee' AS table_name, 'date_range' AS rule, employee_id AS row_id
FROM employee WHERE start_date > end_date
UNION ALL
SELECT 'job_order' AS table_name, 'date_range' AS rule, order_id AS row_id
FROM job_order WHERE start_date > end_date
UNION ALL
SELECT 'job_order' AS table_name, 'headcount' AS rule, order_id AS row_id
FROM job_order WHERE headcount_requested NOT BETWEEN 1 AND 10000
UNION ALL
SELECT 'job_order' AS table_name, 'rate' AS rule, order_id AS row_id
FROM job_order WHERE hourly_rate_huf < 0
UNION ALL
SELECT 'job_assignment' AS table_name, 'date_range' AS rule, assignment_id AS row_id
FROM job_assignment WHERE start_date > end_date
UNION ALL
SELECT 'timesheet' AS table_name, 'period' AS rule, timesheet_id AS row_id
FROM timesheet WHERE period_start > period_end
UNION ALL
SELECT 'timesheet_line' AS table_name, 'hours' AS rule, timesheet_line_id AS row_id
FROM timesheet_line WHERE hours <= 0 OR hours > 24
UNION ALL
SELECT 'invoice' AS table_name, 'period' AS rule, invoice_id AS row_id
FROM invoice WHERE period_start > period_end
UNION ALL
SELECT 'invoice' AS table_name, 'due' AS rule, invoice_id AS row_id
FROM invoice WHERE issue_date > due_date
UNION ALL
SELECT 'invoice_line' AS table_name, 'quantity' AS rule, invoice_line_id AS row_id
FROM invoice_line WHERE quantity <= 0
UNION ALL
SELECT 'invoice_line' AS table_name, 'unit_price' AS rule, invoice_line_id AS row_id
FROM invoice_line WHERE unit_price_huf < 0
