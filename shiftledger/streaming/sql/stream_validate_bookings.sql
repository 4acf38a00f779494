WITH requests AS (
    SELECT DISTINCT * FROM write_request WHERE kind = 'book_hours'
),
tested AS (
    SELECT request_id, concat_ws(',',
        if(timesheet_id IS NULL OR work_date IS NULL OR hours IS NULL OR pay_type_id IS NULL,
           'missing_value', NULL),
        if(abs(hours) >= 1000, 'hours_overflow', NULL),
        if(hours <= 0 OR hours > 24, 'hours_range', NULL),
        if(timesheet_id IS NOT NULL AND timesheet_id NOT IN (SELECT timesheet_id FROM timesheet),
           'unknown_timesheet', NULL),
        if(pay_type_id NOT BETWEEN 1 AND 4, 'unknown_pay_type', NULL),
        if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM job_order),
           'unknown_order', NULL),
        if(assignment_id IS NOT NULL
           AND assignment_id NOT IN (SELECT assignment_id FROM job_assignment),
           'unknown_assignment', NULL)
    ) AS violations
    FROM requests
)
SELECT request_id, if(violations = '', 'accepted', 'quarantined') AS verdict, violations
FROM tested
