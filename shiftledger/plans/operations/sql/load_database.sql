WITH judged_person AS (
    SELECT *, 'loaded' AS outcome FROM person
),
judged_employee AS (
    SELECT *, CASE
        WHEN start_date > end_date
            THEN 'broke'
        WHEN person_id IS NOT NULL AND person_id NOT IN
             (SELECT person_id FROM judged_person WHERE outcome = 'loaded')
          OR employee_status_id NOT BETWEEN 1 AND 4
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM employee
),
judged_client_company AS (
    SELECT *, 'loaded' AS outcome FROM client_company
),
judged_client_site AS (
    SELECT *, CASE
        WHEN client_company_id IS NOT NULL AND client_company_id NOT IN
             (SELECT client_company_id FROM judged_client_company WHERE outcome = 'loaded')
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM client_site
),
judged_job_order AS (
    SELECT *, CASE
        WHEN start_date > end_date
          OR headcount_requested NOT BETWEEN 1 AND 10000
          OR hourly_rate_huf < 0
            THEN 'broke'
        WHEN client_company_id IS NOT NULL AND client_company_id NOT IN
             (SELECT client_company_id FROM judged_client_company WHERE outcome = 'loaded')
          OR client_site_id IS NOT NULL AND client_site_id NOT IN
             (SELECT client_site_id FROM judged_client_site WHERE outcome = 'loaded')
          OR job_role_id NOT BETWEEN 1 AND 6
          OR order_status_id NOT BETWEEN 1 AND 4
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM job_order
),
judged_job_assignment AS (
    SELECT *, CASE
        WHEN start_date > end_date
            THEN 'broke'
        WHEN order_id IS NOT NULL AND order_id NOT IN
             (SELECT order_id FROM judged_job_order WHERE outcome = 'loaded')
          OR employee_id IS NOT NULL AND employee_id NOT IN
             (SELECT employee_id FROM judged_employee WHERE outcome = 'loaded')
          OR assignment_status_id NOT BETWEEN 1 AND 4
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM job_assignment
),
judged_timesheet AS (
    SELECT *, CASE
        WHEN period_start > period_end
            THEN 'broke'
        WHEN employee_id IS NOT NULL AND employee_id NOT IN
             (SELECT employee_id FROM judged_employee WHERE outcome = 'loaded')
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM timesheet
),
judged_timesheet_line AS (
    SELECT *, CASE
        WHEN hours <= 0 OR hours > 24
            THEN 'broke'
        WHEN timesheet_id IS NOT NULL AND timesheet_id NOT IN
             (SELECT timesheet_id FROM judged_timesheet WHERE outcome = 'loaded')
          OR pay_type_id NOT BETWEEN 1 AND 4
          OR order_id IS NOT NULL AND order_id NOT IN
             (SELECT order_id FROM judged_job_order WHERE outcome = 'loaded')
          OR assignment_id IS NOT NULL AND assignment_id NOT IN
             (SELECT assignment_id FROM judged_job_assignment WHERE outcome = 'loaded')
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM timesheet_line
),
judged_invoice AS (
    SELECT *, CASE
        WHEN period_start > period_end
          OR issue_date > due_date
            THEN 'broke'
        WHEN client_company_id IS NOT NULL AND client_company_id NOT IN
             (SELECT client_company_id FROM judged_client_company WHERE outcome = 'loaded')
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM invoice
),
judged_invoice_line AS (
    SELECT *, CASE
        WHEN quantity <= 0
          OR unit_price_huf < 0
            THEN 'broke'
        WHEN invoice_id IS NOT NULL AND invoice_id NOT IN
             (SELECT invoice_id FROM judged_invoice WHERE outcome = 'loaded')
          OR order_id IS NOT NULL AND order_id NOT IN
             (SELECT order_id FROM judged_job_order WHERE outcome = 'loaded')
            THEN 'lost'
        ELSE 'loaded' END AS outcome
    FROM invoice_line
),
judged_change_log AS (
    SELECT *, 'loaded' AS outcome FROM change_log
),
counts(table_name, rows_by_outcome) AS (
    SELECT 'person', histogram(outcome) FROM judged_person
    UNION ALL SELECT 'employee', histogram(outcome) FROM judged_employee
    UNION ALL SELECT 'client_company', histogram(outcome) FROM judged_client_company
    UNION ALL SELECT 'client_site', histogram(outcome) FROM judged_client_site
    UNION ALL SELECT 'job_order', histogram(outcome) FROM judged_job_order
    UNION ALL SELECT 'job_assignment', histogram(outcome) FROM judged_job_assignment
    UNION ALL SELECT 'timesheet', histogram(outcome) FROM judged_timesheet
    UNION ALL SELECT 'timesheet_line', histogram(outcome) FROM judged_timesheet_line
    UNION ALL SELECT 'invoice', histogram(outcome) FROM judged_invoice
    UNION ALL SELECT 'invoice_line', histogram(outcome) FROM judged_invoice_line
    UNION ALL SELECT 'change_log', histogram(outcome) FROM judged_change_log
),
split AS (
    SELECT table_name,
           coalesce(rows_by_outcome['loaded'], 0)::BIGINT AS rows_loaded,
           coalesce(rows_by_outcome['broke'], 0)::BIGINT AS broke_check,
           coalesce(rows_by_outcome['lost'], 0)::BIGINT AS lost_parent
    FROM counts
)
SELECT table_name, rows_loaded + broke_check + lost_parent AS rows_read,
       rows_loaded, broke_check, lost_parent
FROM split
