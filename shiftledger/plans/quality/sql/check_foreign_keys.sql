WITH used AS (
    SELECT 'employee' AS table_name, column_name, employee_id AS row_id,
           id::BIGINT AS missing_id
    FROM employee
    UNPIVOT (id FOR column_name IN (person_id, employee_status_id))
    UNION ALL
    SELECT 'client_site' AS table_name, column_name, client_site_id AS row_id,
           id::BIGINT AS missing_id
    FROM client_site
    UNPIVOT (id FOR column_name IN (client_company_id))
    UNION ALL
    SELECT 'job_order' AS table_name, column_name, order_id AS row_id,
           id::BIGINT AS missing_id
    FROM job_order
    UNPIVOT (id FOR column_name IN (client_company_id, client_site_id, job_role_id, order_status_id))
    UNION ALL
    SELECT 'job_assignment' AS table_name, column_name, assignment_id AS row_id,
           id::BIGINT AS missing_id
    FROM job_assignment
    UNPIVOT (id FOR column_name IN (order_id, employee_id, assignment_status_id))
    UNION ALL
    SELECT 'timesheet' AS table_name, column_name, timesheet_id AS row_id,
           id::BIGINT AS missing_id
    FROM timesheet
    UNPIVOT (id FOR column_name IN (employee_id))
    UNION ALL
    SELECT 'timesheet_line' AS table_name, column_name, timesheet_line_id AS row_id,
           id::BIGINT AS missing_id
    FROM timesheet_line
    UNPIVOT (id FOR column_name IN (timesheet_id, pay_type_id, order_id, assignment_id))
    UNION ALL
    SELECT 'invoice' AS table_name, column_name, invoice_id AS row_id,
           id::BIGINT AS missing_id
    FROM invoice
    UNPIVOT (id FOR column_name IN (client_company_id))
    UNION ALL
    SELECT 'invoice_line' AS table_name, column_name, invoice_line_id AS row_id,
           id::BIGINT AS missing_id
    FROM invoice_line
    UNPIVOT (id FOR column_name IN (invoice_id, order_id))
),
known(column_name, missing_id) AS (
    SELECT 'person_id', person_id FROM person
    UNION ALL SELECT 'employee_id', employee_id FROM employee
    UNION ALL SELECT 'client_company_id', client_company_id FROM client_company
    UNION ALL SELECT 'client_site_id', client_site_id FROM client_site
    UNION ALL SELECT 'order_id', order_id FROM job_order
    UNION ALL SELECT 'assignment_id', assignment_id FROM job_assignment
    UNION ALL SELECT 'timesheet_id', timesheet_id FROM timesheet
    UNION ALL SELECT 'invoice_id', invoice_id FROM invoice
    UNION ALL SELECT 'employee_status_id', unnest(generate_series(1, 4))
    UNION ALL SELECT 'order_status_id', unnest(generate_series(1, 4))
    UNION ALL SELECT 'assignment_status_id', unnest(generate_series(1, 4))
    UNION ALL SELECT 'pay_type_id', unnest(generate_series(1, 4))
    UNION ALL SELECT 'job_role_id', unnest(generate_series(1, 6))
)
SELECT * FROM used ANTI JOIN known USING (column_name, missing_id)
