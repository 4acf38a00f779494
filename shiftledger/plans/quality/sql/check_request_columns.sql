WITH required(kind, needed) AS (
    VALUES
        ('create_order', ['client_company_id', 'client_site_id', 'job_role_id',
                          'headcount_requested', 'start_date', 'end_date', 'hourly_rate_huf']),
        ('amend_order', ['order_id']),
        ('delete_order', ['order_id']),
        ('assign', ['order_id', 'employee_id', 'start_date', 'end_date']),
        ('set_status', ['assignment_id', 'status_id']),
        ('submit_timesheet', ['employee_id', 'start_date', 'end_date']),
        ('book_hours', ['timesheet_id', 'work_date', 'hours', 'pay_type_id']),
        ('bill_client', ['client_company_id', 'start_date', 'end_date']),
        ('onboard', ['person_id', 'start_date']),
        ('register_client', ['company_name']),
        ('save_person', ['given_name', 'family_name'])
),
arguments AS (
    SELECT DISTINCT request_id, kind, person_id, j.key AS column_name, j.value ->> '$' AS value
    FROM write_request r, json_each(to_json(r)) j
)
SELECT request_id, kind, column_name,
       CASE WHEN value IS NULL AND list_contains(needed, column_name)
             AND (kind != 'save_person' OR person_id IS NULL) THEN 'missing'
            WHEN length(value) > MAP {'notes': 400, 'company_name': 200, 'given_name': 80,
                                      'family_name': 80, 'email': 254, 'phone': 30}[column_name]
                THEN 'too_long'
            WHEN abs(TRY_CAST(value AS DECIMAL(18, 2)))
                 >= MAP {'hours': 1000, 'hourly_rate_huf': 10000000000}[column_name] THEN 'overflow'
       END AS rule
FROM arguments LEFT JOIN required USING (kind)
WHERE rule IS NOT NULL
